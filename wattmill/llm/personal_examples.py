"""Synthetic PII training examples for an unlabelled corpus.

Corpus excerpts are labelled with the regex patterns. Synthetic values are then inserted, both in
formats the patterns match and in formats they miss, along with hard negatives such as dates,
prices and hashes. The examples are only used to train the tagger; the corpus is not modified.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from wattmill.llm.personal_patterns import Span, find_pattern_spans

# Placeholders: # is a digit, N a number up to 255, H a hex digit, W a word, E a domain suffix.
_VALUE_TEMPLATES = {
    "email": (
        "W@W.E",
        "W.W@W.E",
        "W##@W.W.E",
        "W.##@W#.W.E",
        "W_W@W-W.E",
        "W+W@W.E",
        "W @ W.E",
        "W[at]W.E",
        "W.W(at)W.E",
        "W [at] W [dot] E",
        "W.W [at] W [dot] E",
        "W(at)W(dot)E",
        "W## (at) W (dot) E",
        "W[at]W[dot]E",
        "W@W[.]E",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N.N.#.#",
        "N[.]N[.]N[.]N",
        "N.N.N[.]N",
        "N(.)N(.)N(.)N",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
        "####/####/####/####",
        "#### - #### - #### - ####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "(###) #### ####",
        "####/#######",
    ),
    None: (
        "N",
        "####",
        "######",
        "########",
        "#.#",
        "#.#.",
        "#.#.##",
        "v#.##.#",
        "N.##",
        "$N.##",
        "N,###",
        "N,###,###",
        "N%",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "(####)",
        "####-##-## ##:##:##",
        "####-####",
        "N-N",
        "[N]",
        "N, N, N",
        "N N",
        "#.########",
        "W##",
        '"HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
        "@W",
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "www.W.E",
        "https://W.E/W/N",
        "W.W",
        "(W)",
        "[W]",
        "W @ N",
        "at W.",
        "W-W",
    ),
}
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk", "info")

# Delimiters placed immediately before and after a value, weighted towards a space.
_LEADING_DELIMITERS = (*" " * 8, "\n", ": ", " (", " <", ' "', "=")
_TRAILING_DELIMITERS = (*" " * 8, "\n", ". ", ", ", ".\n", ") ", "> ", '" ', "!! ")


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, width: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Return ``count`` labelled texts of ``width`` characters, each with PII or a hard negative."""
    rng = Random(seed)
    words = re.findall(r"\b[A-Za-z]{2,14}\b", " ".join(excerpts))
    examples = []
    for _ in range(count):
        kind = rng.choice([*_VALUE_TEMPLATES, "email", None, None])
        value = _fill_template(rng.choice(_VALUE_TEMPLATES[kind]), words, rng)[:width]
        prefix, suffix = (rng.choice(excerpts) if excerpts else "" for _ in range(2))
        prefix += rng.choice(_LEADING_DELIMITERS)
        prefix = prefix.rjust(width)[::-1][: rng.randint(0, width - len(value))][::-1]
        suffix = rng.choice(_TRAILING_DELIMITERS) + suffix
        end = len(prefix) + len(value)
        spans = find_pattern_spans(prefix + " " * len(value) + suffix)
        spans += [Span(kind, len(prefix), end)] if kind else []
        examples.append(((prefix + value + suffix).ljust(width)[:width], spans))
    return examples


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    def generate_word() -> str:
        if words and rng.random() < 0.5:
            return rng.choice(words)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randint(0, 255)),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": generate_word,
        "E": lambda: rng.choice(_DOMAIN_SUFFIXES),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
