"""Predict products for names that no rule matches, using rule-matched names as training data."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    log1p,
    regexp_extract_all,
    transform,
    translate,
)

from ratelake.functions.dates import utc_day
from ratelake.learning.sharded_regression import with_class_probabilities
from ratelake.plans.conform import named_records
from ratelake.plans.products import classify_product
from ratelake.workspace import materialize

# Each token is hashed into two features, so two tokens are indistinguishable only if both collide.
FEATURES_PER_TOKEN = 4
MAX_FEATURES = 1 << 18

PENALTY = 1e-3
ITERATIONS = 30

# Broadcast up to 8 MB of coefficients. Larger models are sharded and give the same result.
MAX_BROADCAST_COEFFICIENTS = 1 << 20

# Accented letters and full-width digits, and their ASCII equivalents.
VARIANTS = "áéíóúü０１２３４５６７８９"
PLAIN = "aeiouu0123456789"


def name_tokens() -> Column:
    """Tokenize a name into words, character trigrams, numbers and their log-scale magnitudes.

    Trigrams generalize to misspellings, and magnitudes to nearby terms such as 365 for 360. Tokens
    are namespaced by layout, so features are not shared between layouts.
    """
    normalized = translate("name", VARIANTS, PLAIN)

    def extract_all(pattern: str) -> Column:
        return regexp_extract_all(normalized, lit(pattern), 1)

    def to_magnitude(number: Column) -> Column:
        return format_string("#%.0f", log1p(number.cast("double")) * 2)

    def to_hash_keys(token: Column) -> Column:
        return array(concat_ws(":", "layout", token), concat_ws("@", token, "layout"))

    intercept = array(lit(""))
    words = extract_all(r"(\p{L}+|[0-9]+)")
    trigrams = transform(
        extract_all(r"(?=(\p{L}{3}))"), lambda text: concat(lit("~"), text)
    )
    tokens = concat(
        intercept, words, trigrams, transform(extract_all("([0-9]+)"), to_magnitude)
    )
    return flatten(transform(array_distinct(tokens), to_hash_keys))


def suggest_products(
    files: DataFrame, institutions: DataFrame, rules: DataFrame, cutoff: date
) -> DataFrame:
    """Predict a product within the same layout for each product name, with a confidence score.

    A multinomial regression is trained on names that a rule matched in files stored before
    `cutoff`. `later_records` counts a name's records on or after `cutoff`, for evaluating accuracy.
    """
    is_holdout = utc_day("modified_at") >= cutoff
    name_counts = (
        named_records(files, institutions)
        .groupBy("layout", "name")
        .agg(
            count_if(~is_holdout).alias("earlier"),
            count_if(is_holdout).alias("later_records"),
        )
    )
    names = materialize(
        classify_product(name_counts, rules).withColumns(
            {
                "rule_product_id": expr("if(matched, product_id, NULL)"),
                "tokens": name_tokens(),
            }
        )
    )
    examples = names.filter("matched AND earlier > 0")
    products = sorted(examples.select("product_id", "layout").distinct().collect())
    return _with_best_product(names, examples, products).select(
        "layout",
        "name",
        "rule_product_id",
        "later_records",
        "predicted_product_id",
        "confidence",
    )


def _with_best_product(
    names: DataFrame, examples: DataFrame, products: list[Row]
) -> DataFrame:
    ids = lit([product.product_id for product in products]).cast("array<bigint>")
    layouts = lit([product.layout for product in products]).cast("array<string>")
    if len(products) > 1:
        labelled = examples.withColumns(
            {
                "label": array_position(ids, col("product_id")) - 1,
                "weight": log1p("earlier"),
            }
        )
        scored = _with_probabilities(names, labelled, len(products))
    else:
        scored = names.withColumn("chance", array_repeat(lit(1.0), len(products)))
    candidates = arrays_zip("chance", ids.alias("id"), layouts.alias("layout"))
    return (
        scored.withColumn(
            "options", F.filter(candidates, lambda c: c["layout"] == col("layout"))
        )
        .withColumn("best", array_max("options"))
        .selectExpr(
            "*",
            "best.id AS predicted_product_id",
            "try_divide(best.chance, aggregate(options.chance, 0D, (a, b) -> a + b)) AS confidence",
        )
    )


def _with_probabilities(
    names: DataFrame, labelled: DataFrame, num_classes: int
) -> DataFrame:
    (vocab_size,) = (
        names.select(explode("tokens")).agg(approx_count_distinct("col")).first()
    )
    num_features = min(
        1 << (FEATURES_PER_TOKEN * vocab_size).bit_length(), MAX_FEATURES
    )
    vectorizer = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    rows, examples = (
        vectorizer.transform(df).drop("tokens") for df in (names, labelled)
    )
    if num_features * num_classes > MAX_BROADCAST_COEFFICIENTS:
        sort_keys = ["layout", "name"]
        return with_class_probabilities(
            rows, examples, sort_keys, num_features, num_classes, PENALTY, ITERATIONS
        )
    regression = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=PENALTY,
        fitIntercept=False,
        maxIter=ITERATIONS,
    )
    scored = regression.fit(examples).transform(rows)
    return scored.withColumn("chance", vector_to_array("probability"))
