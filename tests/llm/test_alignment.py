"""Token alignment against a plain comparison of all token pairs."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from metrotrends.llm import alignment


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_hand(rows):
    """The expected result, from every pair of tokens of each text."""
    first = Tokenizer.from_file(files()[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    found, count = [], collections.Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a, b = [], []
        ends_a, ends_b = (np.cumsum([len(x) for x in part[:len(ids)]]).tolist() for part, ids in ((bytes_a, a), (bytes_b, b)))
        links = [(i, j) for i, (x, s) in enumerate(zip(ends_a, [0, *ends_a])) for j, (y, t) in enumerate(zip(ends_b, [0, *ends_b])) if s < y and t < x]
        cuts = sorted(set(ends_a) & set(ends_b))
        inside = lambda ids, ends, lo, hi: ",".join(str(i) for i, e in zip(ids, ends) if lo < e <= hi)
        written = ";".join(f"{inside(a, ends_a, lo, hi)}|{inside(b, ends_b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
        count.update((a[i], b[j]) for i, j in links)
        found.append((doc_id, a, b, len(cuts), [(a[i], b[j]) for i, j in links], hashlib.sha256(written.encode()).hexdigest() if a else ""))
    top = collections.Counter()
    for (_, y), n in count.items():
        top[y] = max(top[y], n)
    return [(d, len(a), len(b), g, len(links), sum(count[p] == top[p[1]] for p in links), sum(count[p] for p in links), sha)
            for d, a, b, g, links, sha in found]


@pytest.mark.parametrize("frequent", [1_000_000, 20, 1])
def test_alignment_equals_all_pairs(spark, frequent):
    rng = random.Random(3)
    parts = ["the ", "internationalisation ", "don't ", "é", "漢字", "\n\n", "  ", "12345 ", "<|endoftext|>", "<s>", "\t", "Zkqx", "naïve ", "𝄞", "▁"]
    rows = [(i, "".join(rng.choice(parts[:-1] if i % 9 else parts) for _ in range(rng.randint(1, 40)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " "), (5, rows[5][1]), (None, "no id"), (103, "same words again " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "'x' as pairs")
    got = alignment.compare_tokenizers(docs, *files(), frequent=frequent)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(by_hand(rows), key=str)


def test_runs_of_equal_tokens_are_jumped():
    rng = np.random.default_rng(1)
    for share in (0.0, 0.02, 0.5):
        ends = np.unique(rng.integers(1, 9000, 3000))
        a, b = (np.union1d(ends[rng.random(len(ends)) >= share], ends[-1:]) for _ in range(2))
        both = np.union1d(a, b)
        i, j = alignment.align(a, b)
        assert (i == np.searchsorted(a, both)).all() and (j == np.searchsorted(b, both)).all()


def test_no_documents(spark):
    assert alignment.compare_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0


def test_few_blocks_are_held_at_a_time(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        docs = spark.createDataFrame([(k, f"text number {k}") for k in range(24)], "doc_id long, text string").coalesce(1)
        blocks = alignment.link_tokens(docs, *files())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    parts = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in blocks.inputFiles()]
    assert sum(p.num_rows for p in parts) == 12
    assert max(p.row_group(k).num_rows for p in parts for k in range(p.num_row_groups)) <= 4
