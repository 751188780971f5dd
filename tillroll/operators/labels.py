"""Groups of spellings that mean the same label, to propose one spelling for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

SHORTEST, LONGEST = 4, 60  # letters of the forms in which a typing error is looked for


def _more_frequent_forms(forms: DataFrame, dominance: int) -> DataFrame:
    """``field``, ``form`` and ``head``, the most frequent form one typing error away.

    Two forms are one error apart if they are equal once at most one letter is
    left out of each.  Every form is listed under what is then left of it, and
    only the most frequent form of each such list matters, so no pairs of forms
    are made.
    """
    form = F.col("form")
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(form)),
        lambda i: F.concat(form.substr(F.lit(1), i - 1), form.substr(i + 1, F.length(form))),
    )
    listed = forms.filter(F.length(form).between(SHORTEST, LONGEST)).select(
        "field", "form", "rows", F.explode(F.array_distinct(F.array_append(shorter, form))).alias("left")
    )
    most = listed.groupBy("field", "left").agg(F.max(F.struct("rows", "form")).alias("most"))
    return (
        listed.join(most, ["field", "left"])
        .groupBy("field", "form", "rows")
        .agg(F.max("most").alias("most"))
        .filter(F.col("most.rows") >= dominance * F.col("rows"))
        .select("field", "form", F.col("most.form").alias("head"))
    )


def label_clusters(raw: DataFrame, fields: Sequence[str] = ("category", "gender"), dominance: int = 10) -> DataFrame:
    """Every spelling in ``fields`` with its number of rows and the ``label`` proposed for it.

    Spellings that differ in case and white space only are one form.  A form
    also joins another that is one typing error away (a letter wrong, missing,
    extra or misplaced) and at least ``dominance`` times as frequent, and with
    it the form which that one joins.  So two common labels stay apart, however
    alike they are.  The label is the most frequent spelling of the form joined,
    the first in order among equals.  Forms under 4 or over 60 letters join no
    other.  Nulls are left out.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    form = F.trim(F.regexp_replace(F.lower("value"), r"\s+", " "))
    spellings = (
        raw.select(*fields)
        .unpivot([], list(fields), "field", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("form", form)
        .checkpoint()
    )
    forms = spellings.groupBy("field", "form").agg(
        F.sum("rows").alias("rows"), F.min(F.struct(-F.col("rows"), "value")).getField("value").alias("label")
    )
    links = _more_frequent_forms(forms, dominance).checkpoint()
    while True:  # each turn doubles the steps followed, and each step multiplies the rows
        onward = links.select("field", F.col("form").alias("head"), F.col("head").alias("next"))
        followed = links.join(onward, ["field", "head"], "left").checkpoint()
        if followed.filter("next IS NOT NULL").isEmpty():
            break
        links = followed.select("field", "form", F.coalesce("next", "head").alias("head"))
    labels = forms.select("field", F.col("form").alias("head"), "label")
    return (
        spellings.join(links, ["field", "form"], "left")
        .withColumn("head", F.coalesce("head", "form"))
        .join(labels, ["field", "head"])
        .select("field", "value", "rows", "label")
    )
