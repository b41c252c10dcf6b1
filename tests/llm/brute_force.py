"""Pure-Python reference implementations of the operators. Input rows must have unique ids."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import Rows


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def remove_repeated_passages(rows: Rows, window: int = 20) -> list[tuple]:
    """Return (id, word count, removed word count, remaining text) for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed = utf8(text).split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, len(words), len(removed), remaining))
    return results


def remove_repeated_bytes(rows: Rows, length: int = 200) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, remaining bytes) tuples."""
    texts = [(doc_id, utf8(text)) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), sum(mask), len(re.findall(b"\1+", mask)), remaining)
        )
    return results


def contamination(rows: Rows, benchmark_items: Rows, window: int = 13) -> list[tuple]:
    """Return (id, word count, matched word count, matched item ids, overlap >= 5%) tuples."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", utf8(text).lower()))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words, hits, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        ids_csv = ",".join(sorted(str(item) for item in matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                ids_csv,
                20 * len(hits) >= max(len(words), 1),
            )
        )
    return results


def get_shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = tuple(utf8(text).lower().split())
    return {
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicates(rows: Rows, percent: int) -> list[tuple]:
    """Return (id, shingle count, min id in its connected component, id == min id) tuples."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right) if b not in groups[a] else 0
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (key, len(shingles[key]), min(groups[key]), key == min(groups[key]))
        for key in shingles
    ]
