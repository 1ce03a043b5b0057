"""Suggest classes for products that are missing from the SKU classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    log,
    mode,
    posexplode,
    regexp_extract_all,
    zeroifnull,
)

from casetally.functions.amounts import safe_divide, total
from casetally.functions.codes import is_sale
from casetally.functions.columns import all_not_null, explode_rows
from casetally.functions.text import normalize_name, trim_to_null
from casetally.operators.aggregates import select_distinct_keys
from casetally.operators.joins import join_small_lookup
from casetally.operators.masters import get_sku_classes
from casetally.operators.ranking import top_n_per_group
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

ATTRIBUTES = ("marca", "pack", "kpi_premium", "ms_ss")
# The product master also has these attributes, but its values are less reliable.
STATED_ATTRIBUTES = ("marca", "pack")
# Prices within this factor of each other tend to fall into the same band.
PRICE_BAND_RATIO = 1.1
# Every billed product has this feature, so each can fall back to the most frequent class.
FALLBACK_FEATURE = "commonest class"


def _format_feature(*parts: str | Column) -> Column:
    """Concatenate the parts into a readable feature label, or null if any part is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def _extract_name_features(materials: DataFrame) -> DataFrame:
    """Extract unigram and bigram features from each product's name."""
    tokens = regexp_extract_all(normalize_name("nombre"), lit(r"[\p{L}\p{N}]+"), 0)
    token = col("word")
    next_token = get("words", col("place") + 1)
    features = array(
        _format_feature("name has ", token),
        _format_feature("name has ", token, " ", next_token),
    )
    return (
        materials.select("material_id", tokens.alias("words"))
        .select("*", posexplode("words").alias("place", "word"))
        .select("material_id", explode(features).alias("clue"))
    )


def _extract_stated_classes(materials: DataFrame) -> DataFrame:
    """Return the product master's attribute values as both candidate classes and features."""
    stated_classes = _unpivot_classes(materials, STATED_ATTRIBUTES)
    return stated_classes.withColumn(
        "clue",
        _format_feature("product master says ", normalize_name("suggested_value")),
    )


def _compute_buyer_affinities(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute the mean premium and multipack shares of each product's buyers.

    A buyer's share is measured over the other products they bought. The means are returned as
    percentages rounded to the nearest ten.
    """
    purchase_keys = ["cliente_id", "material_id"]
    purchases = select_distinct_keys(
        lines.filter(is_sale() & all_not_null("cliente_id")), purchase_keys
    )
    segments = {
        "premium": col("kpi_premium") == "Premium",
        "multipack": col("ms_ss") == "MS",
    }

    def count_other_products(condition: Column) -> Column:
        current_row_count = zeroifnull(condition.cast("int"))
        return (
            count_if(condition).over(Window.partitionBy("cliente_id"))
            - current_row_count
        )

    affinities = (
        safe_divide(
            count_other_products(in_segment),
            count_other_products(in_segment.isNotNull()),
        ).alias(segment)
        for segment, in_segment in segments.items()
    )
    return (
        join_small_lookup(purchases, classes, ["material_id"])
        .select("material_id", *affinities)
        .groupBy("material_id")
        .agg(
            *(
                F.round(100 * avg(segment), -1).cast("int").alias(segment)
                for segment in segments
            )
        )
    )


def _extract_billing_features(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Extract category, case size, price band and buyer affinity features for each product."""
    is_priced_sale = (
        is_sale() & (col("hl") > 0) & (col("gsi") > 0) & (col("caja_fisica") > 0)
    )
    products = lines.groupBy("material_id").agg(
        mode("estratificacion", deterministic=True).alias("category"),
        *(
            total(name, is_priced_sale).alias(name)
            for name in ("hl", "gsi", "caja_fisica")
        ),
    )
    category = col("category")
    price_band = floor(
        F.pow(PRICE_BAND_RATIO, floor(log(PRICE_BAND_RATIO, safe_divide("gsi", "hl"))))
    )
    litres_per_case = F.round(100 * safe_divide("hl", "caja_fisica"), 1)
    features = array(
        lit(FALLBACK_FEATURE),
        _format_feature("sold as ", category),
        _format_feature("case of ", litres_per_case, " l"),
        _format_feature(category, " from ", price_band, " per hl"),
        _format_feature(
            category,
            " from ",
            price_band,
            " per hl in a case of ",
            litres_per_case,
            " l",
        ),
        _format_feature(category, " whose buyers are ", col("premium"), "% premium"),
        _format_feature(
            category, " whose buyers are ", col("multipack"), "% multipack"
        ),
    )
    enriched_products = products.join(
        _compute_buyer_affinities(lines, classes), "material_id", "left"
    )
    return enriched_products.select("material_id", explode(features).alias("clue"))


def _unpivot_classes(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    rows = (
        {"attribute": lit(name), "suggested_value": trim_to_null(col(name))}
        for name in attributes
    )
    return products.select("material_id", explode_rows(*rows)).dropna()


def _smoothed_confidence(match_count: Column, total_count: Column) -> Column:
    """Return the match rate, adding 1 to the denominator so rare features don't appear certain."""
    return (match_count / (total_count + 1)).alias("confidence")


def _score_candidate_classes(
    features: DataFrame, stated_classes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the candidate classes predicted by each product's features, with their confidence."""
    feature_support = F.sum("support").over(Window.partitionBy("clue", "attribute"))
    rules = (
        features.join(labels, "material_id")
        .groupBy("clue", "attribute", "suggested_value")
        .agg(count("*").alias("support"))
        .select("*", _smoothed_confidence(col("support"), feature_support))
    )
    # A brand or pack that no classified product has yet can only come from the product master.
    match_count = count_if(col("suggested_value") == col("actual"))
    master_accuracy = (
        stated_classes.join(
            labels.toDF("material_id", "attribute", "actual"),
            ["material_id", "attribute"],
        )
        .groupBy("attribute")
        .agg(
            match_count.alias("support"), _smoothed_confidence(match_count, count("*"))
        )
    )
    unseen_classes = stated_classes.join(rules, ["clue", "attribute"], "anti").join(
        master_accuracy, "attribute"
    )
    support_order = [desc("support"), "suggested_value"]
    top_rules = top_n_per_group(rules, ["clue", "attribute"], support_order, 1).drop(
        "place"
    )
    return features.join(top_rules, "clue").unionByName(unseen_classes)


def suggest_sku_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest brand, pack, premium and multipack classes for unclassified billed products.

    Features are extracted from each product's name, master data, price, case size and buyers.
    Feature-to-class rules are learned from the classified products, and each unclassified product
    takes its highest-confidence rule per attribute. Each suggestion reports the feature as
    `evidence` and its `support` in classified products, so that maintainers can review it.
    """
    tables = Tables(spark, source)
    classes = get_sku_classes(tables.sku_master, *ATTRIBUTES)
    stated_classes = materialize(
        _extract_stated_classes(tables.materials), "stated-classes"
    )
    features = (
        _extract_billing_features(
            tables.sales.filter(all_not_null("material_id")), classes
        )
        .unionByName(_extract_name_features(tables.materials))
        .unionByName(stated_classes.select("material_id", "clue"))
    )
    features = materialize(features.dropna().distinct(), "product-clues")
    unclassified = features.filter(col("clue") == FALLBACK_FEATURE).join(
        classes, "material_id", "anti"
    )
    candidates = _score_candidate_classes(
        features, stated_classes, _unpivot_classes(classes, ATTRIBUTES)
    )
    confidence_order = [desc("confidence"), "clue"]
    return (
        top_n_per_group(candidates, ["material_id", "attribute"], confidence_order, 1)
        .join(unclassified, "material_id", "semi")
        .join(tables.materials.select("material_id", "nombre"), "material_id", "left")
        .select(
            "material_id",
            col("nombre").alias("nombre_sku"),
            "attribute",
            "suggested_value",
            "confidence",
            "support",
            col("clue").alias("evidence"),
        )
    )
