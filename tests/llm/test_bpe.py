from __future__ import annotations

import os
import struct
import subprocess
import sys
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from lendtally.llm import bpe
from lendtally.llm.bpe import Vocabulary, decode_tokens, encode_texts
from lendtally.llm.queries import (
    VOCABULARY_FILE,
    load_multilingual_vocabulary,
    token_round_trip,
)
from tests.compare import collect_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, read_table_rows

EDGE_CASE_FRAGMENTS = [
    *"aeé日🙂 \n\t\r\x1c\x85\xa0 ́'1²٣.!",
    "'s",
    "'LL",
    "  ",
    "the",
    "ing",
    "====",
    "aaa",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


def generate_edge_case_texts() -> list[str]:
    rng = Random(3)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(500)
    ]


def test_token_ids_match_tiktoken(docs_of, vocabulary):
    unicode_sample = (
        chr(code_point)
        for code_point in range(0, sys.maxunicode // 8, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [*generate_edge_case_texts(), "a" * 20_000, "'s ".join(unicode_sample)]
    actual = [
        ids
        for _, ids in collect_rows(
            encode_texts(docs_of(texts), vocabulary), "doc_id", "token_ids"
        )
    ]
    assert actual == plain.rank_encoder(VOCABULARY_FILE).encode_ordinary_batch(texts)


@pytest.mark.parametrize("remembered_bytes", [0, 2000])
def test_caching_across_batches_does_not_change_token_ids(
    docs_of, vocabulary, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 300)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", remembered_bytes)
    actual = [
        ids
        for _, ids in collect_rows(
            encode_texts(docs_of(generate_edge_case_texts()), vocabulary),
            "doc_id",
            "token_ids",
        )
    ]
    assert actual == plain.rank_encoder(VOCABULARY_FILE).encode_ordinary_batch(
        generate_edge_case_texts()
    )


def test_token_ids_and_offsets_match_huggingface_tokenizer(docs_of):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.post_processor = None
    expected = [
        (encoding.ids, encoding.offsets) for encoding in map(tokenizer.encode, texts)
    ]
    for filename in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        encoded_rows = encode_texts(
            docs_of(texts), Vocabulary.load(tokenizer_dir / filename)
        ).collect()
        actual = [
            (row.token_ids, list(zip(row.token_starts, row.token_ends, strict=True)))
            for row in encoded_rows
        ]
        assert actual == expected
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_dir / "word_bpe_49k.json")


def test_decodes_character_split_across_tokens(spark, vocabulary):
    ids = plain.rank_encoder(VOCABULARY_FILE).encode_ordinary("a𓀀")
    cases = [ids, ids[:2], ids[2:], None, [None, -1, 10**6]]
    tokens_df = spark.createDataFrame(
        [(case,) for case in cases], "token_ids array<int>"
    )
    full, head, tail, missing, unknown = decode_tokens(tokens_df, vocabulary).collect()
    assert len(ids) > 2 and head.decoded_bytes + tail.decoded_bytes == "a𓀀".encode()
    assert [row.decoded_text for row in (full, head, missing, unknown)] == [
        "a𓀀",
        "a�",
        "",
        "�" * 3,
    ]


def test_round_trips_edge_case_rows(spark, odd_docs, vocabulary):
    decoded_rows = decode_tokens(
        encode_texts(odd_docs, vocabulary), vocabulary
    ).collect()
    assert [(row.decoded_text, row["computed"]) for row in decoded_rows] == [
        (text or "", "extra") for _, text in EDGE_CASE_ROWS
    ]
    assert (
        decode_tokens(encode_texts(odd_docs.limit(0), vocabulary), vocabulary).collect()
        == []
    )
    for sql_literal, expected in (("NULL", ""), ("X'61FF'", "a�")):
        encoded_df = encode_texts(
            spark.sql(f"SELECT CAST({sql_literal} AS STRING) AS text"), vocabulary
        )
        assert decode_tokens(encoded_df, vocabulary).first().decoded_text == expected


def test_executor_does_not_need_package_or_vocabulary_file(vocabulary, tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: vocabulary.split(pa.array(["it's 12"])).to_pylist()
    )
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(), 'lendtally' in sys.modules)"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
    )
    assert stdout.strip() == b"""['it', "'s", ' 12'] False"""


def test_query_matches_tiktoken(spark, medium_dir):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        ids = plain.rank_encoder(VOCABULARY_FILE).encode_ordinary(text)
        digests = (
            sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert collect_rows(token_round_trip(spark, medium_dir)) == sorted(expected)
