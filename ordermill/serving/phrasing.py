"""Parse plain-English questions into a measure, customer filters and a city.

The parser is rule-based and uses no language model. It maps synonyms to canonical terms, extracts
the filters, and requires the remaining text to match a known measure pattern. Anything else is
rejected, because a partial match (treating "revenue last week" as "revenue") would silently return
a wrong number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.spelling import normalise_text
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.joins import lookup_join
from ordermill.serving.lookups import DEFAULT_LIMIT
from ordermill.sources.scratch import SizedDataFrame

# Filler phrases to remove, and phrases to normalize to "count".
STOP_PHRASES = "for the board meeting|quick question|thank you|add up"
COUNT_PHRASES = "how many|number of|how large|how big|size of"

# Space-separated synonyms, keyed by canonical term.
SYNONYMS = {
    "revenue": "sales turnover income money spend spends spent spending earn earns earned",
    "order": "purchase basket transaction",
    "orders": "purchases transactions",
    "customer": "buyer client shopper spender member account",
    "customers": "buyers clients shoppers spenders members accounts people",
    "average": "avg mean typical",
    "value": "worth amount",
    "city": "town where",
    "cities": "towns",
    "top": "highest most best biggest largest greatest leading leads",
    "bottom": "lowest least fewest smallest worst weakest",
    "medium": "mid",
    "inactive": "dormant lapsed",
}

# Words that do not affect the meaning of a question.
STOP_WORDS = (
    "a about all altogether among an are at base been bring brings brought by came can could did do"
    " does for from generate generated generates get give has have hello hi how i in is it list"
    " made make makes me much name of on our overall place placed please profile s show tell thanks"
    " the there to total us was we were what which with you"
)

NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty"
)

# Regex for each measure, matched after removing stop words and the word "customers".
MEASURES = {
    "revenue": "revenue",
    "orders": "(count )?orders|order count",
    "average_order_value": "average order value|order value average|(average )?revenue per order",
    "spend_per_customer": (
        "(average )?revenue per customer|average (customer )?revenue|(customer )?revenue average"
    ),
    "orders_per_customer": (
        "(average )?(count )?orders per customer|count orders (customer )?average"
    ),
}

MAX_LIST_LENGTH = 1000

# A city name must follow one of these words and span at most _MAX_CITY_WORDS words.
_PREPOSITIONS = ("in", "for", "of", "from", "at", "does", "did", "has")
_MAX_CITY_WORDS = 8

_CLUSTER_PATTERN = r"(high|medium|low) value cluster"
_BAND_PATTERN = r"(high|medium|low) value(?: band| segment)?"
_RECENCY_PATTERN = r"(active|warm|inactive)"
_CUSTOMER_ID_PATTERN = r"customer (?:id |no |number )?([0-9]+)"
_LIST_LENGTH_PATTERN = rf"([0-9]+|{NUMBER_WORDS.replace(' ', '|')})"


def parse_questions(questions: DataFrame, cities: SizedDataFrame) -> DataFrame:
    """Parse each distinct `question` into an intent, measure, filters and result limit.

    `cities` maps each `city` spelling to its normalized form, `name_words`. The intent is "figure"
    (a scalar), top or bottom cities or customers, or null if the question is unsupported.
    """
    synonym_pairs = ",".join(
        f"{word}:{term}" for term, words in SYNONYMS.items() for word in words.split()
    )
    canonical_sql = f"transform(split(rest, ' '), word -> coalesce(str_to_map('{synonym_pairs}')[word], word))"
    parsed = (
        _link_cities(questions, cities)
        .withColumn(
            "rest",
            F.regexp_replace(
                _remove_phrases("rest", STOP_PHRASES), COUNT_PHRASES, "count"
            ),
        )
        .withColumn("rest", F.expr(f"array_join({canonical_sql}, ' ')"))
    )
    for name, pattern in {
        "cluster": _CLUSTER_PATTERN,
        "band": _BAND_PATTERN,
        "recency": _RECENCY_PATTERN,
        "asked_id": _CUSTOMER_ID_PATTERN,
        "length": rf"(?:(?<=top |bottom )|(?=\w+ (?:top|bottom|cities|customers))){_LIST_LENGTH_PATTERN}",
    }.items():
        extracted = F.nullif(F.regexp_extract("rest", rf"\b{pattern}\b", 1), F.lit(""))
        remainder = F.regexp_replace("rest", rf"\b{pattern}\b ?(.*)", "$2")
        parsed = parsed.withColumns({name: extracted, "rest": remainder})

    keywords = _remove_phrases("rest", STOP_WORDS.replace(" ", "|"))
    measure_text = _remove_phrases("left", "top|bottom|city|cities|who")
    measure_text = F.regexp_replace(measure_text, r"\brevenue( revenue)+\b", "revenue")
    return _parse_intent(
        parsed.withColumn("left", keywords).withColumn("named", measure_text)
    )


def normalize_text(text: Column) -> Column:
    """Convert text to lowercase, Unicode-normalized words separated by single spaces."""
    return F.trim(F.regexp_replace(normalise_text(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def _remove_phrases(column: str, pattern: str) -> Column:
    return F.trim(F.regexp_replace(column, f"(?<![^ ])(?:{pattern})(?: |$)", ""))


def _link_cities(questions: DataFrame, cities: SizedDataFrame) -> DataFrame:
    """Extract the longest matching city name from each question, leaving other words in `rest`.

    If the question uses an exact spelling from gold, `city` is set to that spelling. Otherwise, or
    if the question is all lowercase or all uppercase, it matches every spelling with the same
    `name_words`.
    """
    tokenized = questions.withColumn(
        "words", F.split(normalize_text(F.col("question")), " ")
    )
    ngrams = (
        tokenized.selectExpr("question", "words", "posexplode(words) AS (before, word)")
        .where(F.col("word").isin(*_PREPOSITIONS) & F.expr("before + 1 < size(words)"))
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_MAX_CITY_WORDS}, size(words) - before - 1))) n",
        )
        .withColumn(
            "name_words", F.expr("array_join(slice(words, before + 2, n), ' ')")
        )
        .drop("words")
    )
    # Surrounding spaces count as part of a city name unless all words are multiple spaces apart.
    text_sql = "trim(if(question RLIKE '[^ ] [^ ]', question, regexp_replace(question, ' +', ' ')))"
    is_partial_word = (
        rf"substring_index({text_sql}, ' ' || city, -1) RLIKE r'^[\p{{L}}\p{{N}}]'"
    )
    is_single_case = "question IN (lower(question), upper(question))"
    is_exact_match = F.expr(
        f"contains({text_sql}, ' ' || city) AND NOT ({is_partial_word} OR {is_single_case})"
    )
    spelling_count = F.count("*").over(Window.partitionBy("name_words"))
    city_lookup = cities._replace(
        frame=cities.frame.withColumn("spellings", spelling_count)
    )
    mentions = lookup_join(ngrams, city_lookup, ["name_words"], "inner")
    mentions = mentions.withColumn("exact", is_exact_match | (F.col("spellings") == 1))
    order_by = [F.desc("n"), "before", F.desc("exact"), F.length("city").desc(), "city"]
    return tokenized.join(
        deduplicate_by_key(mentions, ["question"], order_by), "question", "left"
    ).selectExpr(
        "question",
        "name_words",
        "if(exact, city, NULL) AS city",
        "exact AND spellings > 1 AS spelt_otherwise",
        f"n IS NULL AND try_element_at(words, -1) IN {_PREPOSITIONS[:5]} AS cut_off",
        """if(n IS NULL, array_join(words, ' '), trim(
            regexp_replace(array_join(slice(words, 1, before + 1), ' '), '(the )?city of$', 'in')
            || ' ' || array_join(slice(words, before + n + 2, size(words)), ' '))) AS rest""",
    )


def _parse_intent(parsed: DataFrame) -> DataFrame:
    def has_word(pattern: str) -> str:
        return rf"left RLIKE r'(^| )({pattern})( |$)'"

    measure_cases = " ".join(
        f"WHEN bare RLIKE '^({pattern})$' THEN '{name}'"
        for name, pattern in MEASURES.items()
    )
    return parsed.selectExpr(
        "*",
        f"CASE WHEN {has_word('top')} THEN 'top' WHEN {has_word('bottom')} THEN 'bottom' END AS direction",
        f"""CASE WHEN {has_word('city|cities')} THEN 'cities'
                 WHEN {has_word('who')} OR direction IS NOT NULL AND {has_word('customers?')}
                 THEN 'customers' END AS ranked""",
        r"""trim(regexp_replace(named, if(ranked = 'customers',
                r'(?<!per )\bcustomers?\b ?', r'\bcustomers\b ?'), '')) AS bare""",
        f"""CASE WHEN named RLIKE '^(count customers?|customer count)$'
                      OR ranked = 'cities' AND named = 'customers' THEN 'customers'
                 WHEN named LIKE 'count customer%' THEN NULL
                 WHEN bare = '' AND coalesce(ranked, asked_id) IS NOT NULL THEN 'revenue'
                 {measure_cases} END AS measure""",
        f"""CASE WHEN length IS NULL THEN if({has_word('cities')} OR ranked = 'customers'
                                             AND {has_word('customers')}, {DEFAULT_LIMIT}, 1)
                 ELSE coalesce(try_cast(length AS int),
                     array_position(split('{NUMBER_WORDS}', ' '), length)) END AS places""",
        f"""CASE WHEN cut_off OR measure IS NULL OR {has_word('top')} AND {has_word('bottom')} THEN NULL
                 WHEN asked_id IS NOT NULL AND try_cast(asked_id AS bigint) IS NULL THEN NULL
                 WHEN coalesce(ranked, direction, length) IS NULL THEN 'figure'
                 WHEN asked_id IS NOT NULL OR places NOT BETWEEN 1 AND {MAX_LIST_LENGTH} THEN NULL
                 WHEN if(ranked = 'cities', name_words IS NULL AND NOT {has_word('who')},
                         measure IN ('revenue', 'orders', 'average_order_value'))
                 THEN direction || '_' || ranked END AS intent""",
    ).selectExpr(
        "question",
        "intent",
        "if(intent IS NULL, NULL, measure) AS measure",
        "initcap(band) || ' Value' AS band",
        "initcap(recency) AS recency",
        "initcap(cluster) || ' Value' AS cluster",
        "try_cast(asked_id AS bigint) AS asked_id",
        "name_words",
        "city",
        "intent IS NOT NULL AND spelt_otherwise AS spelt_otherwise",
        "int(places) AS places",
    )
