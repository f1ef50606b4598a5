import random
import re
from collections import Counter, defaultdict

import pytest

from wardlink.llm import near_duplicates
from wardlink.llm.near_duplicates import classify_documents, connect, join_texts, keep_one_of_each, with_text_key


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    size = min(5, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if size else frozenset()


def brute_force(rows, threshold=0.8):
    """Links of each text and the least key of its connected group."""
    texts = list({t for _, t in rows if t is not None})
    sets, head, links = [shingles(t) for t in texts], {t: t for t in texts}, Counter()
    where = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            where[x].append(i)

    def root(t):
        while head[t] != t:
            t = head[t]
        return t

    for i, s in enumerate(sets):
        for j, shared in Counter(j for x in s for j in where[x] if j > i).items():
            if shared >= threshold * (len(s) + len(sets[j]) - shared):
                links[texts[i]] += 1
                links[texts[j]] += 1
                head[root(texts[i])] = root(texts[j])
    least = {}
    for key, t in rows:
        if t is not None and key is not None:
            least[root(t)] = min(key, least.get(root(t), key))
    return {t: (least.get(root(t)), links[t]) for t in texts}


@pytest.fixture(scope="module")
def made():
    """Made-up texts: groups of close and less close variants, chains, copies and odd rows."""
    draw, rows = random.Random(11), []
    for group in range(60):
        text = [f"v{draw.randrange(5000)}" for _ in range(draw.choice([8, 60, 200]))]
        for _ in range(draw.choice([1, 2, 5])):
            rows.append((len(rows), " ".join(text)))
            text = text[:]
            for _ in range(max(1, len(text) // 60)):
                text[draw.randrange(len(text))] = f"x{draw.randrange(5000)}"
    base = [f"b{i}" for i in range(150)]
    for i in range(130):  # many near copies of one text
        rows.append((1000 + i, " ".join([*base[: i % 50], f"n{i}", *base[i % 50 :]])))
    rows += [(2000 + i, rows[0][1]) for i in range(40)]
    rows += [(3000, None), (3001, None), (3002, ""), (3003, " .. "), (3004, "three small words"), (3005, "Three, small words!"), (3006, "three small"), (None, rows[0][1]), (None, "a row without a key but with text"), (5, rows[70][1]), rows[9], rows[9]]
    return rows


@pytest.mark.parametrize("most", [1500, 40])
def test_equals_brute_force(spark, made, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "MOST_TEXTS", most)
    table = spark.createDataFrame([(*r, "x") for r in made], "doc_id long, text string, links string").repartition(6)
    texts = with_text_key(table).select("text", "text_key").distinct()
    found = {r.text: (r.class_id, r.links) for r in join_texts(table).join(texts, "text_key").collect()}
    assert found == brute_force(made)


def test_one_of_each_class_stays(spark, made):
    made = [r for i, r in enumerate(made) if r[0] != 5 or i == 5]  # one text for each key, so that keys tell classes apart
    table = spark.createDataFrame([(*r, "x") for r in made], "doc_id long, text string, text_key string").repartition(6)
    kept = [(r.doc_id, r.text) for r in keep_one_of_each(table).collect()]
    classes = brute_force(made)
    named = [classes[t][0] for _, t in kept if t is not None]
    assert len(named) == len(set(named)) == len({c for c, _ in classes.values()})
    assert sum(t is None for _, t in kept) == 2


def test_long_chains_are_one_group(spark):
    order = random.Random(2).sample(range(300), 300)
    edges = [(max(a, b), min(a, b)) for a, b in zip(order, order[1:])] + [(901, 900), (902, 900), (902, 901)]
    found = dict(connect(spark.createDataFrame(edges, "child long, parent long")).distinct().collect())
    assert found == {**dict.fromkeys(range(1, 300), 0), 901: 900, 902: 900}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert join_texts(none).count() == keep_one_of_each(none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    classes = brute_force(rows)
    expected = sorted(str((i, *(classes[t] if t is not None else (i, 0)))) for i, t in rows)
    assert sorted(str(tuple(r)) for r in classify_documents(spark, f"{data_root}/{folder}").collect()) == expected


def test_recall_that_cannot_be_reached_is_refused(spark):
    with pytest.raises(ValueError):
        join_texts(spark.createDataFrame([(1, "a")], "doc_id long, text string"), threshold=0.3)
