"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from tillroll.llm.term_tree import grow, rank_documents

DOCS = "doc_id bigint, text string, score string"
ITEMS = "item_id bigint, text string, rank string"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]


def expected(docs, items, top=10):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    lengths = [c.total() for _, c in counted]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(term for _, c in counted for term in c)
    texts = {}
    for item, text in items:
        texts.setdefault(item, set()).update(terms(text))
    for item, wanted in texts.items():
        scored = []
        for (doc, c), length in zip(counted, lengths, strict=True):
            m = 10 + 90 * length * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in wanted
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        for rank, (score, _, _, doc) in enumerate(sorted(scored)[:top], 1):
            yield item, rank, doc, -score


def test_ranks_equal_a_full_search(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(150)] + ["É", "é", "Straße", "A_b", "中文", "x1-y2", "ÀB"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(most):
        return " ".join(random.choices(words, weights, k=random.randint(0, most)))

    docs = [(i, text(60)) for i in range(3000)] + [(None, text(20)), (None, None), (7, "w1 w149"), (7, "w1 w149")]
    docs += [(9000 - i, "W140 w141, w142") for i in range(700)] + [(8000, "w120 " * 30000)]
    items = [(i, text(12)) for i in range(40)] + [(None, "w140"), (50, None), (51, "w120"), (51, "w3"), (51, "w3"), (52, "absent")]
    frames = [
        spark.createDataFrame([(*row, "clash") for row in rows], schema).repartition(3)
        for rows, schema in ((docs, DOCS), (items, ITEMS))
    ]
    wanted = set(expected(docs, items))
    for most in (20_000, 60):  # one block and several
        found = [tuple(row) for row in rank_documents(*frames, most_terms=most).collect()]
        assert set(found) == wanted and len(found) == len(wanted)


def test_no_documents_or_items(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", None)], DOCS)
    items = spark.createDataFrame([(1, "a", None)], ITEMS)
    assert rank_documents(none, items).collect() == []
    assert rank_documents(one, items.limit(0)).collect() == []


def test_nodes_hold_shared_paths():
    paths = sorted([[0, 1, i] for i in range(40)] + [[0]] * 50 + [[2, i] for i in range(3)])
    nodes = grow(paths, 10)
    for i, (first, end, parent) in enumerate(nodes):
        assert end - first <= 10 or paths[first] == paths[end - 1] or any(p == i for *_, p in nodes)
        if parent >= 0:
            assert nodes[parent][0] <= first < end <= nodes[parent][1]
