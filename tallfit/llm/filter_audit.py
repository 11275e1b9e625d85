"""What each of several document filters removes, in every order in which they could be applied.

A document is described by the filters that it fails. There are few such combinations, so documents are
counted by them once, and all orders are then played through on the counts: a recursive query extends
each beginning of an order by every filter that isn't in it yet and carries the filters applied so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallfit.session import new_output_dir

MAX_FILTERS = 6  # 720 orders; the work grows with their number

# Every order's beginnings with every combination of failed filters, and what happens to it at that step.
ORDERS_SQL = """
    with recursive steps (prefix, applied, fails, step, letter, kept, removed, redundant, alone) as (
        select distinct '', 0, fails, 0, '', true, false, false, false from {cells}
        union all
        select concat(prefix, substr({letters}, i + 1, 1)), applied | (1 << i), fails, step + 1, substr({letters}, i + 1, 1),
            fails & (applied | (1 << i)) = 0,
            fails & (1 << i) > 0 and fails & applied = 0,
            fails & (1 << i) > 0 and fails & applied > 0,
            fails = 1 << i
        from steps lateral view explode(sequence(0, length({letters}) - 1)) as i
        where applied & (1 << i) = 0
    )
    select * from steps where step > 0
"""


def failed_filters(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, str], copies: str) -> DataFrame:
    """``(part, fails, docs, good, toxic)``: documents by the set of filters they fail, as bits in order of ``filters``.

    Only a digest of each text leaves the scan, and copies of a text are counted before they meet.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    bits = {letter: 1 << i for i, letter in enumerate(filters)}
    fails = sum((F.when(F.expr(rule), bits[c]).otherwise(0) for c, rule in filters.items() if c != copies), F.lit(0))
    rows = rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), fails.alias("fails"))

    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    same = ["digest", "part", "fails", "good", "toxic"]
    rows = rows.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    texts = rows.groupBy(same).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    own = F.when(F.coalesce(F.col("first.doc_id") == smallest, F.lit(True)), F.col("first.n")).otherwise(0)
    texts = texts.withColumn("own", own)
    each = F.array(
        F.struct(F.col("fails"), F.col("own").alias("docs")),
        F.struct(F.col("fails").bitwiseOR(bits.get(copies, 0)).alias("fails"), (F.col("n") - F.col("own")).alias("docs")),
    )
    counted = texts.select("part", "good", "toxic", F.inline(each)).where("docs > 0")
    return counted.groupBy("part", "fails").agg(
        F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, str], copies: str = "") -> DataFrame:
    """The effect of ``filters`` on ``docs`` (``doc_id``, ``text``) at every step of every order, for each value of ``part``.

    ``filters`` maps one letter each to the SQL condition under which a document fails. Conditions may use
    ``text`` and its ``words``, an array without white space; a null text is empty. The filter named by
    ``copies`` has no condition: a document fails it if one with a smaller ``doc_id`` has the same text,
    in whatever part. ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    Returns ``part`` (null: empty string), ``filter_order``, ``step`` from 1, its ``letter``, and counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed with quality or
    toxic 1), and ``shapley``: what the letter removes, summed over all orders. An empty table has no parts.
    """
    if len(filters) > MAX_FILTERS or any(len(c) != 1 or not c.isalnum() for c in filters):
        raise ValueError(f"filters needs at most {MAX_FILTERS} entries, each named by one letter")
    spark = docs.sparkSession
    path = new_output_dir(spark, "filter-audit")
    counted = failed_filters(docs, labels, part, filters, copies)
    counted.write.parquet(f"{path}/cells")
    cells = spark.read.schema(counted.schema).parquet(f"{path}/cells")
    spark.sql(ORDERS_SQL, cells=cells, letters="".join(filters)).write.parquet(f"{path}/steps")
    steps = spark.read.parquet(f"{path}/steps")

    def total(condition: str, column: str = "docs"):
        return F.sum(F.when(F.col(condition), F.col(column)).otherwise(0))

    effects = steps.join(cells, "fails").groupBy("part", "prefix", "step", "letter").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"), total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"))
    orders = steps.where(F.col("step") == len(filters)).select(F.col("prefix").alias("filter_order")).distinct()
    begun = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("n"))
    begun = begun.select("filter_order", F.expr("left(filter_order, n)").alias("prefix"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return effects.join(begun, "prefix").withColumn("shapley", shapley).select(
        "part", "filter_order", "step", "letter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
