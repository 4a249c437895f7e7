"""Synthetic text samples for the tests."""

import random

_SYLLABLES = "ka lo mi ne su ra ti po ve da zu ße é ño".split()

CLASHING_COLUMNS = (
    *(
        "key_id",
        "key_hash",
        "_row",
        "_copy",
        "fingerprint",
        "component",
        "count",
        "start",
        "end",
        "spans",
        "kind",
    ),
    *("id", "n_tokens", "score", "language", "Status", "block", "word", "a.b", "kept"),
    *(
        "host",
        "declared",
        "shares",
        "text_key",
        "edits",
        "tally",
        "row_no",
        "vector",
        "anchor",
        "Accepted",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` seeded random words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO\tthree",
    "  leading and trailing  ",
    "it's they're I'M we'll 'd 1234567 3.14 a1b2",
    "no break  space  em　 wide\x85 next \x1c file  \n line à é\n\n\n end",
    "汉字かな交じり文 😀😀 👩‍👩‍👧 עברית ΑΒΓ İß ﻿ ▁piece",
    "a<|endoftext|>b <|endoftext|> c <s> </s> <unk>",
    "nul\x00byte \x00 \r\n\r\n windows",
    "x" * 30_000,
    " " * 3_000 + "far",
    "again " * 4_000,
    generate_text(1, 40_000),
    generate_text(2, 300),
    generate_text(2, 300),
]
# Also covers a duplicate row, one ID with two different texts, null IDs and a negative ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_text(3, 80)),
    (100, generate_text(3, 80)),
    (101, generate_text(4, 60)),
    (101, generate_text(5, 70)),
    (None, generate_text(6, 50)),
    (None, generate_text(2, 300)),
    (None, None),
    (-5, generate_text(7, 30)),
]
