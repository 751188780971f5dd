"""Groups of label spellings."""

import random
from collections import Counter

from tests.conftest import data_dir
from tillroll.operators.labels import label_clusters
from tillroll.plans import audits


def proposed(spark, counts, **options):
    rows = [(value,) for value, n in counts.items() for _ in range(n)]
    found = label_clusters(spark.createDataFrame(rows, "category string"), ["category"], **options).collect()
    assert {r.value: r.rows for r in found} == {v: n for v, n in counts.items() if v is not None}
    return {r.value: r.label for r in found}


def test_typing_errors_join_the_common_label(spark):
    counts = {
        "Electronics": 200, "electronics ": 3, "Electronic": 12, "Electonic": 1, "Elecrtonics": 2, "Male": 90, "Female": 95,
        "mael": 1, "Toys": 30, "Tops": 20, "M": 20, "F": 1, "Home  & garden": 2, "Home & Garden": 2, "": 1, " ": 1, None: 4,
        "x" * 90: 40, "x" * 89: 1,
    }
    found = proposed(spark, counts)
    groups = {
        "Electronics": ["Electronics", "electronics ", "Electronic", "Electonic", "Elecrtonics"],
        "Male": ["Male", "mael"], "Home  & garden": ["Home  & garden", "Home & Garden"], "": ["", " "],
    }
    joined = {value: label for label, values in groups.items() for value in values}
    assert found == {value: joined.get(value, value) for value in counts if value is not None}


def test_equals_a_comparison_of_all_pairs(spark):
    chance = random.Random(3)
    counts = Counter("".join(chance.choices("ab", k=chance.randint(3, 7))) for _ in range(60))
    counts = {value: n * chance.choice([1, 5, 30]) for value, n in counts.items()}

    def left(value):
        return {value} | {value[:i] + value[i + 1:] for i in range(len(value))} if len(value) > 3 else set()

    def label(value):
        most = max(((n, other) for other, n in counts.items() if left(other) & left(value)), default=(0, value))
        return label(most[1]) if most[0] >= 3 * counts[value] else value

    found = proposed(spark, counts, dominance=3)
    assert found == {value: label(value) for value in counts}
    assert len(set(found.values())) < len(found)


def test_stored_spellings_get_the_declared_labels(spark):
    for folder in ("sf0.001", "odd"):
        found = {(r.field, r.value): r.label for r in audits.label_clusters(spark, data_dir(folder)).collect()}
        audited = audits.category_label_audit(spark, data_dir(folder)).collect()
        assert set(found) == {(r.field, r.value) for r in audited}
        declared = {(r.field, r.trimmed_lower): r.value for r in audited if r.canonical}
        for r in audited:
            if (r.field, r.trimmed_lower) in declared:
                assert found[r.field, r.value] == declared[r.field, r.trimmed_lower]
