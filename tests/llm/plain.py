"""Naive reference implementations of the corpus operators, used as test oracles."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import tiktoken
from xxhash import xxh64_intdigest

from lendtally.llm.bpe import SPLIT_PATTERN


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def find_flagged_spans(flags: bytes | bytearray) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", flags)]


@cache
def rank_encoder(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = list(map(as_bytes, texts))
    counts = Counter(
        hash(text[i : i + length])
        for text in encoded
        for i in range(len(text) - length + 1)
    )
    spans_per_text = []
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\x01" * length
        spans_per_text.append(find_flagged_spans(repeat_mask))
    return spans_per_text


def find_repeated_passages(
    texts: list[str | None], length: int, min_words: int
) -> list[list[tuple[int, int]]]:
    """Find repeated spans that are at least ``length`` bytes long or overlap at least ``min_words`` words."""
    min_words_pattern = re.compile(rb"\s*(?:\S+\s+){%d}\S" % (min_words - 1))

    def iter_windows(text: bytes):
        for i in range(len(text)):
            if match := min_words_pattern.match(text, i, i + length - 1):
                yield i, match[0]
            if i + length <= len(text):
                yield i, text[i : i + length]

    encoded = list(map(as_bytes, texts))
    counts = Counter(
        hash(window) for text in encoded for _, window in iter_windows(text)
    )
    spans_per_text = []
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for i, window in iter_windows(text):
            if counts[hash(window)] > 1:
                repeat_mask[i : i + len(window)] = b"\x01" * len(window)
        spans_per_text.append(find_flagged_spans(repeat_mask))
    return spans_per_text


def find_contamination(
    texts: list[str | None], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return the word count, matched word count, matched byte spans and matched benchmark item IDs for each text."""

    def find_words(text: str | None) -> list[re.Match]:
        return list(
            re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", as_bytes(text).lower())
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := [match[0] for match in find_words(text)]:
            for i in range(max(1, len(words) - window + 1)):
                item_ids_by_ngram[tuple(words[i : i + window])].add(item_id)
    results = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        matches = find_words(text)
        words, hit_mask, matched_ids = (
            tuple(match[0] for match in matches),
            bytearray(len(matches)),
            set(),
        )
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in item_ids_by_ngram:
                    hit_mask[i : i + length] = b"\x01" * length
                    matched_ids |= item_ids_by_ngram[words[i : i + length]]
        spans = [
            (matches[start].start(), matches[end - 1].end())
            for start, end in find_flagged_spans(hit_mask)
        ]
        results.append(
            (len(words), sum(hit_mask), spans, sorted(map(str, matched_ids - {None})))
        )
    return results


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", as_bytes(text).lower())
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints: list[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    """
    roots, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        roots |= dict.fromkeys(component, component[0])
    return roots


def group_by_simhash(docs: list[tuple], max_distance: int = 4) -> list[tuple]:
    """Return the ID, unsigned fingerprint and smallest ID in the connected component for each (ID, text) pair."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    roots = cluster_fingerprints([value for _, value in fingerprints], max_distance)
    ids_by_root = defaultdict(set)
    for doc_id, value in fingerprints:
        ids_by_root[roots[value]] |= {doc_id} - {None}
    return [
        (doc_id, value, min(ids_by_root[roots[value]], default=None))
        for doc_id, value in fingerprints
    ]
