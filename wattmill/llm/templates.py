"""Article extraction by inferring each host's page template (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often on every page. Spark aggregates
a hash of each token's occurrence vector over all pages of its host, and frequent tokens with equal
vectors form an equivalence class. A class is valid if it starts with an element and is contained in
one element of another valid class; the nested valid classes form the template. Page content between
template tokens fills its slots, and the article is the region whose slots contain most of the
host's prose.

Static template text and slots that are mostly links are dropped without relying on semantic markup.
Content that the page marks as navigation, adverts or comments is also dropped.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import release_checkpoints
from wattmill.core.sizing import repartition_if_small
from wattmill.llm.frames import OperatorInput, iter_text_batches, stage, make_text_udf
from wattmill.llm.markup import PARAGRAPH_TAGS, ROOT, Token, tokenize_html

_OCCURRENCE_SCHEMA = pa.schema(
    {"host": pa.string(), "is_element": pa.bool_()}
    | dict.fromkeys(
        ("page", "token", "parent", "place", "count", "prose", "links"), pa.int64()
    )
)

# The article search descends into an element only if it has more than _DOMINANT_SHARE of its
# parent's prose, and the paragraphs that would be excluded have at most _OUTLIER_SHARE.
_DOMINANT_SHARE = 0.6
_OUTLIER_SHARE = 0.05


class _TemplateToken(NamedTuple):
    """A template token's class, rank in that class, and mean prose and link characters per page."""

    group: int
    turn: int
    prose: float
    links: float


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_support: float = 0.1
) -> DataFrame:
    """Return one row per ``host`` with a JSON ``template`` inferred from ``url`` and ``html``.

    Hosts with no detectable template are omitted. A token is frequent if it appears on at least
    ``min_pages`` pages and a ``min_support`` fraction of its host's pages. A template therefore has
    at most ``1 / min_support`` times the tokens of an average page, and only those tokens are
    shuffled to a single task, regardless of the host's page count.
    """
    rows = OperatorInput(pages, ("url", "html")).rows.select(
        _extract_host().alias("host"), "html"
    )
    rows = repartition_if_small(
        rows.where((col("host") != "") & col("html").isNotNull())
    )
    occurrences = rows.withColumn("page", xxhash64("html")).mapInArrow(
        _extract_token_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA)
    )
    tokens = occurrences.groupBy("host", "token", "parent", "is_element").agg(
        count("*").alias("pages"),
        F.sum(xxhash64("page", "count").cast("decimal(20)")).alias("vector"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        *(F.sum(name).alias(name) for name in ("place", "prose", "links")),
    )
    # Require two distinct pages, since duplicates of one page do not indicate a template.
    tokens = stage(
        tokens.where(col("pages") >= min_pages).where("first_page != last_page")
    )
    page_counts = tokens.where(col("token") == ROOT).select(
        "host", col("pages").alias("host_pages")
    )
    is_frequent = col("pages") >= min_support * col("host_pages")
    frequent = lookup_join(tokens, page_counts, ["host"]).where(is_frequent)
    templates = stage(
        frequent.groupBy("host").applyInArrow(
            _build_host_template, "host string, template string"
        )
    )
    release_checkpoints(tokens)
    return templates


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article's decoded blocks in page order, joined by spaces.

    ``templates`` are inferred from ``pages`` if not provided. Pages without a template, such as
    those with a null url, are extracted using only their own prose. Null or empty html produces
    empty text. Every row gets a result, ids are not used, and long pages are not truncated.
    """
    source = OperatorInput(pages, ("url", "html"))
    templates = infer_templates(pages) if templates is None else templates
    with_host = repartition_if_small(source.rows).withColumn("host", _extract_host())
    with_template = lookup_join(with_host, templates, ["host"], "left", salt_by=["url"])
    return source.result(
        with_template,
        text=make_text_udf(_extract_article_batch, "string")("html", "template"),
    )


def _extract_host() -> Column:
    authority = regexp_extract("url", r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]*)", 1)
    return coalesce(lower(authority), lit(""))


def _count_prose_chars(token: Token) -> int:
    return 0 if token.is_furniture else len(token.text) - token.link_chars


def _extract_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and distinct token. Text also counts towards its direct parent."""
    for batch in batches:
        for batch_slice in iter_text_batches(batch["html"]):
            rows = []
            for page in batch[batch_slice].to_pylist():
                tokens = tokenize_html(page["html"])
                rows_by_key = {}
                for position, token in enumerate(tokens):
                    parent = tokens[token.parent].key
                    fields = (
                        page["host"],
                        bool(token.tag),
                        page["page"],
                        token.key,
                        parent,
                        position,
                    )
                    rows_by_key.setdefault(token.key, [*fields, 0, 0, 0])[-3] += 1
                    for key in (token.key, parent) if token.text else ():
                        rows_by_key[key][-2] += _count_prose_chars(token)
                        rows_by_key[key][-1] += token.link_chars
                rows.extend(rows_by_key.values())
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=_OCCURRENCE_SCHEMA
            )


def _build_host_template(frequent: pa.Table) -> pa.Table:
    """Build one host's template from its frequent tokens."""
    tokens = {token["token"]: token for token in frequent.to_pylist()}
    classes = defaultdict(list)
    for token in sorted(
        tokens.values(), key=lambda token: (token["place"], token["token"])
    ):
        classes[token["vector"]].append(token)

    def is_descendant(token: dict, ancestor: int) -> bool:
        while token["parent"] not in (ancestor, ROOT):
            token = tokens[token["parent"]]
        return token["parent"] == ancestor

    child_classes = defaultdict(list)
    for vector, (first, *others) in classes.items():
        is_non_root_element = first["is_element"] and first["token"] != ROOT
        if is_non_root_element and all(
            is_descendant(other, first["parent"]) for other in others
        ):
            child_classes[tokens[first["parent"]]["vector"]].append(vector)
    valid_classes = [tokens[ROOT]["vector"]]
    for vector in valid_classes:
        valid_classes.extend(child_classes.pop(vector, []))

    members = [
        (token, group, rank)
        for group, vector in enumerate(valid_classes)
        for rank, token in enumerate(classes[vector])
    ]
    for static_text in (token for token, _, _ in members if not token["is_element"]):
        tokens[static_text["parent"]]["prose"] -= static_text["prose"]
        tokens[static_text["parent"]]["links"] -= static_text["links"]
    template = [
        (
            token["token"],
            *position,
            token["prose"] / token["pages"],
            token["links"] / token["pages"],
        )
        for token, *position in members
    ]
    return pa.table({"host": frequent["host"][:1], "template": [json.dumps(template)]})


@lru_cache(maxsize=256)
def _parse_template(template: str | None) -> dict[int, _TemplateToken]:
    return {
        key: _TemplateToken(*fields) for key, *fields in json.loads(template or "[]")
    }


def _extract_article_batch(pages: pa.Array, templates: pa.Array) -> pa.Array:
    texts = []
    for html, template in zip(pages.to_pylist(), templates.to_pylist()):
        tokens = tokenize_html(html)
        # If the slots have no prose, the host's pages share one article; retry without a template.
        texts.append(
            _extract_article_text(tokens, _in_order(tokens, _parse_template(template)))
            or _extract_article_text(tokens, {})
        )
    return pa.array(texts, pa.string())


def _in_order(
    tokens: list[Token], template: dict[int, _TemplateToken]
) -> dict[int, _TemplateToken]:
    """Return the template tokens on a page, excluding classes whose tokens are out of order."""
    matched = {
        token.key: template[token.key] for token in tokens if token.key in template
    }
    last_rank, out_of_order = {}, set()
    for member in matched.values():
        if member.turn < last_rank.get(member.group, 0):
            out_of_order.add(member.group)
        last_rank[member.group] = member.turn
    return {
        key: member
        for key, member in matched.items()
        if member.group not in out_of_order
    }


def _extract_article_text(
    tokens: list[Token], template: dict[int, _TemplateToken]
) -> str:
    """Join the main region's slot texts, prepending the preceding headline if it has none."""
    slots = [
        i
        for i, token in enumerate(tokens)
        if token.text and not token.is_furniture and token.key not in template
    ]
    slots = [i for i in slots if not _is_link_list(tokens, i, template)]
    region = _find_main_region(tokens, slots, template)
    subtree = {region}
    for i in range(region + 1, len(tokens)):
        if tokens[i].parent in subtree:
            subtree.add(i)
    article_slots = [i for i in slots if i in subtree]
    headlines = [i for i in slots if tokens[tokens[i].parent].tag == "h1"]
    if article_slots and subtree.isdisjoint(headlines):
        article_slots[:0] = [i for i in headlines if i < region][-1:]
    return " ".join(tokens[i].text for i in article_slots)


def _is_link_list(
    tokens: list[Token], index: int, template: dict[int, _TemplateToken]
) -> bool:
    """Check whether a text's slot is mostly links, using host-level averages when available."""
    token = tokens[index]
    parent = tokens[tokens[index].parent]
    if not token.link_chars or parent.tag == "h1":
        return False
    if slot := template.get(parent.key):
        return slot.links > slot.prose
    return parent.tag != "p" and token.link_chars > _count_prose_chars(token)


def _find_main_region(
    tokens: list[Token], slots: list[int], template: dict[int, _TemplateToken]
) -> int:
    """Descend from the root to the smallest element that contains most of the prose.

    Template slots are weighted by their average prose length across the host, so a short article
    is not outweighed by adjacent content on an individual page.
    """
    weights = [0.0] * len(tokens)
    parent_keys = [tokens[tokens[i].parent].key for i in slots]
    slot_counts = Counter(parent_keys)
    for i, key in zip(slots, parent_keys):
        weight = (
            template[key].prose / slot_counts[key]
            if key in template
            else _count_prose_chars(tokens[i])
        )
        weights[tokens[i].parent] += weight
    children = defaultdict(list)
    for i in range(len(tokens) - 1, 0, -1):
        if weights[i]:
            weights[tokens[i].parent] += weights[i]
            children[tokens[i].parent].append(i)

    region = 0
    while children[region] and tokens[region].tag != "article":
        containers = [
            i for i in children[region] if tokens[i].tag not in PARAGRAPH_TAGS
        ]
        paragraph_weight = weights[region] - sum(weights[i] for i in containers)
        best = max(containers, key=weights.__getitem__, default=None)
        if best is None or weights[best] <= _DOMINANT_SHARE * weights[region]:
            break
        is_repeated = Counter(tokens[i].key for i in containers)[tokens[best].key] > 1
        is_fragment = is_repeated or paragraph_weight > _OUTLIER_SHARE * weights[region]
        if is_fragment and tokens[best].tag not in ("article", "main"):
            break
        region = best
    return region
