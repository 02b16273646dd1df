"""Odd rows and plain helpers for the tests."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# Made-up texts: copies in other case, near copies, odd white space, NULL, empty and repeated rows.
BASE = "the quick brown fox jumps over a lazy dog while it rains and nobody in the old town of grey stones looks up at all today"
ROWS = [
    (1, BASE, "a"), (2, BASE.upper(), "b"), (3, BASE + " again", "a"), (4, "x" + BASE, None),
    (5, None, "a"), (6, "", "b"), (7, "one two", "a"), (7, "one two", "a"), (8, " \t\n\u00a0", "c"),
    (9, "Éa\u2028b c\x1cd e " * 4, "a"), (10, "\n".join(["same line here"] * 9), "c"), (None, "no id at all", "a"),
    (11, "word " * 6000 + "end", "b"), (12, "ÉCOLE École école", "a"), (13, "a b c d e f g h i j k", "a"),
]
SCHEMA = "doc_id long, text string, source string"
