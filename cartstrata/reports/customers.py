"""Customer reports: top spenders, sales by location, segmentation and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, grouping, lit, when

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import leading
from cartstrata.functions.numbers import TOTAL_TYPE, safe_divide
from cartstrata.functions.times import month_index, truncate_to_month
from cartstrata.operators.dedup import top_per_key
from cartstrata.operators.joins import join_lookup
from cartstrata.operators.ordered import OrderedRows
from cartstrata.operators.reshape import decimals_as_doubles
from cartstrata.plans.mart import load_mart, state_spending
from cartstrata.schema import PERSON_ID, PURCHASED_AT
from cartstrata.sources.scratch import materialize

STATE = "estado_cliente"
CITY = "cidade_cliente"
SPEND = "total_gasto"
FAVOURITE_CATEGORY = "categoria_mais_comprada"

# Ranking expression for each RFM score; a higher value is always better.
RFM_MEASURES = {
    "recency_score": "-dias_desde_ultima_compra",
    "frequency_score": "total_pedidos",
    "spend_score": SPEND,
}

# ABC thresholds: a customer qualifies for a class if higher-ranked customers account for less
# than this percentage of total spend.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_spenders(mart: DataFrame, count: int) -> DataFrame:
    """Return the top customers by descending spend, then ascending id, without a global sort."""
    top_customers = mart.orderBy(desc(SPEND), PERSON_ID).limit(count)
    return top_customers.select(
        PERSON_ID, col(SPEND).cast("double"), FAVOURITE_CATEGORY
    )


def top_spenders_by_state(
    spark: SparkSession, location: str, state: str = "SP", count: int = 10
) -> DataFrame:
    """Return the top spenders in ``state`` (exact match) and their favourite category."""
    return top_spenders(state_spending(Dataset(spark, location), state), count)


def top_spenders_all_states(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Return the top spenders in each state, with their share of the state's spend."""
    mart = load_mart(Dataset(spark, location)).where(col(STATE).isNotNull())
    customers = materialize(mart.select(STATE, PERSON_ID, SPEND, FAVOURITE_CATEGORY))
    top_customers = top_per_key(
        customers, [STATE], [desc(SPEND), PERSON_ID], count, "spend_rank"
    )
    state_totals = customers.groupBy(STATE).agg(F.sum(SPEND).alias("state_spend"))
    return top_customers.join(state_totals, STATE).select(
        STATE,
        "spend_rank",
        PERSON_ID,
        col(SPEND).cast("double"),
        FAVOURITE_CATEGORY,
        safe_divide(SPEND, "state_spend").alias("state_share"),
    )


def location_sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up customers, orders, spend and top favourite category by city, state and overall."""
    grain = when(grouping(CITY) == 0, "city").when(grouping(STATE) == 0, "state")
    grains = [
        (STATE, CITY, FAVOURITE_CATEGORY),
        (STATE, FAVOURITE_CATEGORY),
        (FAVOURITE_CATEGORY,),
    ]
    metrics = {
        "customers": F.count("*"),
        "repeat_customers": count_if(col("total_pedidos") > 1),
        "order_count": F.sum("total_pedidos"),
        "spend": F.sum(SPEND),
    }
    per_category = (
        load_mart(Dataset(spark, location))
        .groupingSets(grains, STATE, CITY, FAVOURITE_CATEGORY)
        .agg(
            grain.otherwise("all").alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    per_location = per_category.groupBy("grain", STATE, CITY).agg(
        *(F.sum(name).alias(name) for name in metrics),
        leading(FAVOURITE_CATEGORY, by="customers").alias("top_category"),
    )
    return decimals_as_doubles(per_location)


def customer_rfm_scores(
    spark: SparkSession, location: str, levels: int = 5
) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, frequency and spend.

    Scores are based on the share of customers who rank strictly lower, so ties always get the
    same score. Only the distinct values of each measure need to be sorted.
    """
    mart = load_mart(Dataset(spark, location)).where("data_ultima_compra IS NOT NULL")
    measures = [
        f"CAST({expr} AS {TOTAL_TYPE}) AS {name}" for name, expr in RFM_MEASURES.items()
    ]
    customers = materialize(mart.selectExpr(PERSON_ID, *measures))

    unpivoted = customers.unpivot([], list(RFM_MEASURES), "measure", "value")
    histogram = unpivoted.groupBy("measure", "value").agg(F.count("*").alias("persons"))
    scores = materialize(
        OrderedRows.of(histogram, ["value"], group_by=["measure"])
        .with_running_sums({"at_most": "persons"})
        .result()
        .withColumn("everyone", customers.agg(F.count("*")).scalar())
        .withColumn(
            "score", F.expr(f"int(1 + {levels:d} * (at_most - persons) div everyone)")
        )
    )
    for name in RFM_MEASURES:
        lookup = scores.where(col("measure") == name).select(
            col("value").alias(name), "score"
        )
        customers = (
            join_lookup(customers, lookup, name)
            .drop(name)
            .withColumnRenamed("score", name)
        )
    return customers.select(PERSON_ID, *RFM_MEASURES)


def customer_value_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank customers with positive spend and assign ABC classes by cumulative share of spend."""
    mart = load_mart(Dataset(spark, location)).where(col(SPEND) > 0)
    spenders = materialize(mart.select(PERSON_ID, SPEND))
    ranked = (
        OrderedRows.of(spenders, [desc(SPEND), PERSON_ID])
        .with_running_sums({"spend_rank": lit(1), "so_far": SPEND})
        .result()
        .withColumn("overall", spenders.agg(F.sum(SPEND)).scalar())
    )
    scaled_preceding_spend = (col("so_far") - col(SPEND)) * 100
    total_spend = col("overall")
    value_class = (
        when(scaled_preceding_spend < total_spend * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_spend < total_spend * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        PERSON_ID,
        col(SPEND).cast("double"),
        "spend_rank",
        safe_divide("so_far", total_spend).alias("cumulative_share"),
        value_class.alias("value_class"),
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    activity = Dataset(spark, location).buyer_activity(truncate_to_month(PURCHASED_AT))
    active_months = activity.selectExpr(PERSON_ID, "period AS month").distinct()
    # In both windows, each partition has at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy(PERSON_ID))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = month_index("month") - month_index("cohort_month")
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )
