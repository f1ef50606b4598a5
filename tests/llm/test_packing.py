import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardlink.llm.packing import WordTokenizer, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_encodings(texts):
    return [[*e.ids, 1] for e in Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_round_trip(documents, pieces, length):
    """Pieces restore each document, and each sequence is gapless; returns the sequences' sizes."""
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        found[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for (doc_id, text), ids in zip(documents, whole_encodings([t for _, t in documents])):
        restored = [i for _, part, _ in sorted(found.pop(doc_id)) for i in part]
        assert restored == ids
    assert not found
    sizes = {}
    for name, parts in sequences.items():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        sizes[name] = at
    assert max(sizes.values(), default=0) <= length
    return sizes


def test_words_encode_as_whole_texts():
    texts = ["Hello, WORLD!!  it's\n\n\tfine... ", "", " ", "É é İ Σίσυφος ΣΑΣ <|endoftext|> a<|startoftext|>b", "x y z\x1cq a\r\nb", "́a ́ café ½² 123,45 don'T", "-- %%% a_b 字符 한국 " * 30]
    texts += [a + b + c for a in ("Straße", "ÉTÉ", "ªº", "µm", "K", "ÿ", "İi", "ſ", "x÷y", "it's") for b in ("", ".", "..", "!?", "'S") for c in ("", " b", "\u0301", "1")]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordTokenizer(VOCABULARY).encode(texts)] == [x[:-1] for x in whole_encodings(texts)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_survive_packing(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").dropDuplicates(["doc_id"]).where("doc_id is not null").repartition(5).persist()
    rows = [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
    sizes = check_round_trip(rows, pack(table, VOCABULARY).collect(), 2048)
    assert sum(sizes.values()) > 0.98 * 2048 * len(sizes)
    table.unpersist()


def test_windows_hold_the_mixture(spark):
    words = "the and of a to in"
    rows = [(i, " ".join([words] * (1 + i % 17)), "large" if i % 3 else "small", "x") for i in range(3000)]
    rows += [(5000, None, None, "x"), (5001, "", "rare", "x"), (5002, words * 3000, "large", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, queue string").repartition(7)
    pieces = pack(table, VOCABULARY, length=64, sequences=32).collect()
    sizes = check_round_trip([r[:2] for r in rows], pieces, 64)
    source, stride = {r[0]: r[2] for r in rows}, 32 + 2
    mixed, total = defaultdict(int), defaultdict(int)
    for p in pieces:
        mixed[p["sequence_id"] // stride, source[p["doc_id"]]] += p["length"]
        total[source[p["doc_id"]]] += p["length"]
    share = total["small"] / sum(total.values())
    windows = sorted({w for w, _ in mixed})[:-2]
    assert len(windows) > 20
    assert all(abs(mixed[w, "small"] - share * 64 * 32) < 5 for w in windows)
    assert sum(sizes.values()) > 0.97 * 64 * len(sizes)


def test_small_sources_alternate_and_keep_their_weight(spark):
    rows = [(i, "the and of a to in " * 2, f"{'ab'[i % 2]}{i % 1500}") for i in range(6000)] + [(9000, "of a to " * 15, "weighted")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    pieces = pack(table, VOCABULARY, length=64, sequences=32, weights={"weighted": 0.5}).collect()
    check_round_trip([r[:2] for r in rows], pieces, 64)
    mixed = defaultdict(lambda: defaultdict(int))
    for p in pieces:
        mixed[p["sequence_id"] // (32 + 2)][rows[min(p["doc_id"], 6000)][2][0]] += p["length"]
    assert mixed[0]["w"] == 46
    windows = [mixed[w] for w in sorted(mixed)[:-1]]
    assert len(windows) > 20
    assert all(0.3 < w["a"] / (w["a"] + w["b"]) < 0.7 for w in windows)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string, source string"), VOCABULARY).count() == 0
