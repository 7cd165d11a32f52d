SELECT cursor_ts FROM stored_cursor
