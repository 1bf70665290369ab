"""Synthetic text data for the tests."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "12 + 34 = 46"),
    (5, "Größe naïve 日本語のテキスト 🙂 \x00 <|endoftext|> it's"),
    (6, generate_text(1, 120)),
    (6, generate_text(1, 120)),
    (6, generate_text(2, 120)),
    (None, generate_text(3, 120)),
    (None, generate_text(3, 100) + " ÉTÉ"),
    (None, None),
    (2**62, generate_text(4, 60_000)),
    (-7, "ab " * 30_000),
]
