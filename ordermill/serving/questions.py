"""Answer stakeholders' plain-English questions from gold and customer_segments.

Questions are deduplicated before parsing. The required measures and rankings are then computed in
one batch and joined back to the questions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import recency_class
from ordermill.operators.joins import lookup_join, estimate_subset_size
from ordermill.serving.phrasing import normalize_text, parse_questions
from ordermill.sources.scratch import SizedDataFrame, stage_dataframe, stage_with_stats

# Columns that a question can filter customers by. Null means no filter.
_GROUP_COLUMNS = ("band", "recency", "cluster", "asked_id")
_SCOPE_COLUMNS = (*_GROUP_COLUMNS, "name_words", "city")
_REQUEST_KEY = ("intent", "measure", *_SCOPE_COLUMNS)

_SUM_COLUMNS = ("cents", "orders", "priced_orders", "customers")
_MEASURE_EXPRESSIONS = {
    "revenue": "cents / 100",
    "orders": "orders",
    "average_order_value": "try_divide(cents / 100, priced_orders)",
    "customers": "customers",
    "spend_per_customer": "cents / 100 / customers",
    "orders_per_customer": "orders / customers",
}
_COUNT_MEASURES = ("orders", "customers")
_SPELLING_VARIANTS_NOTE = " Other spellings of this city are counted apart."


def answer_questions(
    questions: DataFrame, gold: DataFrame, segments: DataFrame
) -> DataFrame:
    """Answer each stored (question_id, question) with a sentence and structured fields.

    Supports revenue, orders, customers, and averages per order and per customer, filtered by any
    combination of city, customer, value band, recency class and cluster. Also supports top or
    bottom cities or customers, with one row per `position`. Other questions get a null intent.

    As in the reports, a customer is counted once per city. A city spelled exactly as in gold
    matches only that spelling; one that differs in case, punctuation or Unicode form matches all
    variants.
    """
    spellings = gold.where("city IS NOT NULL").select("city").distinct()
    cities = stage_with_stats(
        spellings.withColumn("name_words", normalize_text(F.col("city")))
    )
    parsed = stage_with_stats(
        parse_questions(questions.select("question").distinct(), cities)
    )

    customers = stage_dataframe(_build_customer_rows(gold, segments, parsed.frame))
    measures = stage_dataframe(_aggregate_measures(customers, cities))
    requests = estimate_subset_size(
        parsed, parsed.frame.select(*_REQUEST_KEY).distinct()
    )
    max_limit = (
        parsed.frame.where("intent IS NOT NULL").agg(F.max("places")).first()[0] or 1
    )
    entries = (
        _build_scalar_entries(measures)
        .unionByName(_build_city_entries(measures))
        .unionByName(_build_customer_entries(customers, cities, parsed, max_limit))
    )
    requested_entries = lookup_join(
        entries, requests, _REQUEST_KEY, "left_semi", null_safe=True
    )
    top_entries = _top_n_per_group(requested_entries, _REQUEST_KEY, max_limit)
    answers = lookup_join(parsed.frame, top_entries, _REQUEST_KEY, null_safe=True)

    is_sum = f"intent = 'figure' AND asked_id IS NULL AND measure IN {('revenue', *_COUNT_MEASURES)}"
    formatted_answers = (
        answers.where("position IS NULL OR position <= places")
        .withColumn("value", F.expr(f"coalesce(value, if({is_sum}, 0, NULL))"))
        .selectExpr(
            "question",
            "intent",
            "measure",
            "coalesce(position, 1) AS position",
            "if(intent = 'figure', city, found_city) AS city",
            "if(intent = 'figure', asked_id, customer_id) AS customer_id",
            "value",
            f"{_answer_text_sql()} || if(spelt_otherwise, '{_SPELLING_VARIANTS_NOTE}', '') AS answer",
        )
    )
    questions_with_ids = questions.select("question_id", "question")
    return lookup_join(
        questions_with_ids, formatted_answers, ["question"], null_safe=True
    )


def _build_customer_rows(
    gold: DataFrame, segments: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Union gold and segment rows and derive their additive measures.

    Rows of customers referenced by id in a question are included again with `asked_id` set.
    Gold's average excludes orders with a null amount, so total / average gives `priced_orders`.
    """
    customers = gold.unionByName(segments, allowMissingColumns=True).select(
        "customer_id",
        "city",
        F.col("customer_segment").alias("band"),
        recency_class(F.col("days_since_last_order")).alias("recency"),
        F.col("customer_cluster").alias("cluster"),
        money.cents("total_spent").alias("cents"),
        F.col("total_orders").alias("orders"),
        F.expr(
            "if(total_spent = 0, total_orders, bigint(round(total_spent / avg_order_value)))"
        ).alias("priced_orders"),
        F.lit(1).alias("customers"),
    )
    ids = parsed.where("asked_id IS NOT NULL").select("asked_id").distinct()
    requested = lookup_join(
        customers.withColumn("asked_id", F.col("customer_id")),
        ids,
        ["asked_id"],
        "inner",
    )
    return customers.unionByName(requested, allowMissingColumns=True)


def _expand_scopes(df: DataFrame, cities: SizedDataFrame) -> DataFrame:
    """Explode each row into one row per matching filter combination."""
    city_scopes_sql = """array_distinct(array(
        struct(name_words, city),
        struct(name_words, string(NULL) AS city),
        struct(string(NULL) AS name_words, string(NULL) AS city)))"""
    return (
        lookup_join(df, cities, ["city"])
        .selectExpr("* EXCEPT (name_words, city)", f"inline({city_scopes_sql})")
        .withColumn("band", F.expr("explode(array(band, NULL))"))
        .withColumn("recency", F.expr("explode(array(recency, NULL))"))
    )


def _aggregate_measures(customers: DataFrame, cities: SizedDataFrame) -> DataFrame:
    """Compute every measure for every scope, pre-aggregating rows before expanding the scopes."""
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    subtotals = customers.groupBy(*_GROUP_COLUMNS, "city").agg(*sums)
    totals = _expand_scopes(subtotals, cities).groupBy(*_SCOPE_COLUMNS).agg(*sums)
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in _MEASURE_EXPRESSIONS.items()
    )
    return totals.selectExpr(
        *_SCOPE_COLUMNS,
        f"stack({len(_MEASURE_EXPRESSIONS)}, {stack_args}) AS (measure, value)",
    )


def _build_scalar_entries(measures: DataFrame) -> DataFrame:
    return measures.selectExpr(
        "*", "'figure' intent", "city found_city", "bigint(NULL) customer_id"
    )


def _build_city_entries(measures: DataFrame) -> DataFrame:
    return measures.where("city IS NOT NULL").selectExpr(
        "explode(array('top_cities', 'bottom_cities')) AS intent",
        "* EXCEPT (name_words, city)",
        "string(NULL) AS name_words",
        "string(NULL) AS city",
        "city AS found_city",
        "bigint(NULL) AS customer_id",
    )


def _build_customer_entries(
    customers: DataFrame, cities: SizedDataFrame, parsed: SizedDataFrame, limit: int
) -> DataFrame:
    """Build customer ranking candidates for the requested sort orders only.

    A scope's top N is a subset of its groups' top N, so groups are pruned before expanding scopes.
    """
    requested_rankings = (
        parsed.frame.where("intent LIKE '%customers'")
        .select("intent", "measure")
        .distinct()
    )
    rankings = requested_rankings.collect() or [("top_customers", "revenue")]
    stack_args = ", ".join(
        f"'{intent}', '{measure}', double({_MEASURE_EXPRESSIONS[measure]})"
        for intent, measure in rankings
    )
    entries = customers.where(
        "customer_id IS NOT NULL AND asked_id IS NULL"
    ).selectExpr(
        *_GROUP_COLUMNS,
        "city",
        "city AS found_city",
        "customer_id",
        f"stack({len(rankings)}, {stack_args}) AS (intent, measure, value)",
    )
    candidates = _top_n_per_group(
        entries, ("intent", "measure", *_GROUP_COLUMNS, "city"), limit
    )
    return _expand_scopes(candidates.drop("position"), cities)


def _top_n_per_group(
    entries: DataFrame, partition_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` entries per group. Spark prunes the rest before the shuffle."""
    order_by = [
        F.expr("if(intent LIKE 'top%', -value, value)"),
        "customer_id",
        "found_city",
    ]
    position = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    ranked = entries.where("value IS NOT NULL").withColumn("position", position)
    return ranked.where(F.col("position") <= limit)


def _answer_text_sql() -> str:
    number = f"format_number(value, if(measure IN {_COUNT_MEASURES}, 0, 2))"
    measure = f"if(measure IN {_COUNT_MEASURES}, 'number of ', '') || replace(measure, '_', ' ')"
    customer_label = """concat_ws(' ', lower(recency), band, coalesce('customer ' || asked_id, 'customers'),
        'in the ' || cluster || ' cluster')"""
    no_customer_filter = "coalesce(band, recency, cluster) IS NULL AND asked_id IS NULL"
    subject = f"""if(measure = 'customers', 'number of ' || {customer_label},
        {measure} || if({no_customer_filter}, '', ' of ' || {customer_label}))"""
    location = """coalesce(' in "' || city || '"',
        ' in all spellings of "' || name_words || '"', '')"""
    rank = """'the ' || if(position = 1, '', 'no. ' || position || ' ')
        || if(intent LIKE 'top%', 'highest ', 'lowest ')"""
    return f"""CASE
        WHEN intent IS NULL THEN 'I cannot answer that from the customer figures.'
        WHEN value IS NULL THEN 'There are no figures for that.'
        WHEN intent = 'figure' THEN 'The ' || {subject} || {location} || ' is ' || {number} || '.'
        WHEN intent LIKE '%cities'
            THEN '"' || found_city || '" has ' || {rank} || {subject} || ': ' || {number} || '.'
        ELSE 'Among ' || {customer_label} || {location} || ', customer ' || customer_id
            || if(city IS NULL, coalesce(' in "' || found_city || '"', ''), '')
            || ' has ' || {rank} || {measure} || ': ' || {number} || '.'
    END"""
