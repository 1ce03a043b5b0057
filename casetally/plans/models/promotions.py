"""Uplift estimation for promotion and combo discounts.

Two regressions per category model order size and order frequency. Both use fixed effects, comparing
a customer or product only with itself in other weeks, and control for seasonality (and list price,
for order size). This keeps large buyers' better terms and peak-season timing from being mistaken
for uplift. Besides a product's own discounts, the models include competing products' discounts in
the same week (cannibalization) and its own discounts in preceding weeks (stockpiling).

The estimates are causal only to the extent that discounts aren't granted because an order is large.
"""

import itertools
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from casetally.functions.amounts import (
    clamp,
    or_zero,
    safe_divide,
    share_of_total,
    sum_or_zero,
    totals,
)
from casetally.functions.columns import ColumnOrName
from casetally.functions.dates import year_label, year_start
from casetally.operators.aggregates import roll_up, aggregate_lines
from casetally.operators.filters import filter_official_sales
from casetally.operators.joins import join_small_lookup
from casetally.operators.masters import get_current_customers, get_sku_classes
from casetally.operators.regression import fit_fixed_effects
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

PRODUCT_WEEK_KEYS = ("material_id", "week")
# Shrinks weakly supported effects towards zero, like a prior of one standard deviation.
RIDGE_PENALTY = 1.0
# Number of weeks on either side of a week used to estimate its seasonal level.
SEASON_WEEKS = 4
# Minimum number of informative weeks needed to estimate a fit's standard errors.
MIN_WEEKS = 4
NEGLIGIBLE_VARIATION = 1e-9

# For each model, maps its discount regressors to the output columns that report their effects.
EFFECTS = {
    "size": {
        "promotion_depth": "promotion_hl",
        "combo_depth": "combo_hl",
        "rival_depth": "other_products_hl",
        "past_depth": "other_weeks_hl",
    },
    "frequency": {
        "week_depth": "promotion_hl",
        "rival_depth": "other_products_hl",
        "past_depth": "other_weeks_hl",
    },
}
OWN_DISCOUNT_COLUMNS = ("promotion_depth", "combo_depth", "week_depth")
CONTROL_VARIABLES = (
    "season",
    "season_depth",
    "market_swing",
    "early_edge",
    "late_edge",
    "unknown_past",
)


def _add_discount_depths(sales: DataFrame) -> DataFrame:
    lines = filter_official_sales(sales, "cliente_id", "material_id", "fecha_venta")
    promotion = -or_zero("descuento_promocion")
    combo = -or_zero("descuento_combo")
    return lines.filter((col("hl") > 0) & (col("gsi") > 0)).withColumns(
        {
            # The Unix epoch is a Thursday, so offset by 3 days to start weeks on Monday.
            "week": floor((unix_date("fecha_venta") + 3) / 7),
            # Depth is the discount as a share of price, clamped so bad values can't dominate a fit.
            "promotion_depth": clamp(safe_divide(promotion, "gsi"), 0, 1),
            "combo_depth": clamp(safe_divide(combo, "gsi"), 0, 1),
            "list_price": log(safe_divide("gsi", "hl")),
            "discount_spend": promotion + combo,
        }
    )


def _depth_sum(column: str = "depth_sum") -> Column:
    return F.sum(column).alias("depth_sum")


def _aggregate_product_weeks(lines: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Aggregate by product and week. Unclassified products fall back to their billing category."""
    category = col("estratificacion")
    most_frequent = F.max(when(category.isNotNull(), struct("line_count", category)))
    billing_category = most_frequent.over(Window.partitionBy("material_id"))[
        "estratificacion"
    ]
    categorized = (
        aggregate_lines(
            lines, [*PRODUCT_WEEK_KEYS, category], [], _depth_sum("promotion_depth")
        )
        .join(get_sku_classes(sku_master, "categoria"), "material_id", "left")
        .withColumn(
            "categoria", coalesce("categoria", billing_category, lit("unknown"))
        )
    )
    return roll_up(categorized, [*PRODUCT_WEEK_KEYS, "categoria"], [], _depth_sum())


def _aggregate_category_weeks(product_weeks: DataFrame) -> DataFrame:
    """Aggregate by category and week, and estimate each week's baseline demand.

    The baseline comes from the category's neighboring weeks and other categories in the same week.
    The category's own sales that week are excluded because they contain the uplift being measured.
    Neighboring weeks contain uplift too, which the regressions control for with `season_depth`.
    Near either end of the history the window is asymmetric, which biases the level by the trend
    times the neighbors' mean offset; `early_edge` and `late_edge` provide that offset as controls.
    """
    line_count = col("line_count")
    level = col("level")
    season_window = (
        Window.partitionBy("categoria")
        .orderBy("week")
        .rangeBetween(-SEASON_WEEKS, SEASON_WEEKS)
    )

    def sum_neighbors(amount: Column) -> Column:
        return F.sum(amount).over(season_window) - amount

    def log_sum_other_categories(count: Column) -> Column:
        return log1p(F.sum(count).over(Window.partitionBy("week")) - count)

    season_depth = safe_divide(
        sum_neighbors(col("depth_sum")), sum_neighbors(line_count)
    )
    mean_offset = safe_divide(sum_neighbors(col("week")), sum_neighbors(lit(1))) - col(
        "week"
    )
    return (
        roll_up(product_weeks, ["categoria", "week"], [], _depth_sum())
        .withColumn(
            "level",
            coalesce(
                safe_divide(sum_neighbors(line_count), sum_neighbors(lit(1))),
                line_count,
            ),
        )
        .select(
            "categoria",
            "week",
            level,
            line_count.alias("category_lines"),
            col("depth_sum").alias("category_depth_sum"),
            zeroifnull(season_depth).alias("season_depth"),
            (
                log_sum_other_categories(line_count) - log_sum_other_categories(level)
            ).alias("market_swing"),
            greatest(mean_offset, lit(0)).alias("early_edge"),
            greatest(-mean_offset, lit(0)).alias("late_edge"),
        )
    )


def _build_promotion_calendar(product_weeks: DataFrame, stock_weeks: int) -> DataFrame:
    """Compute own, competing-product and lagged promotion depth per product and week.

    `unknown_past` is the share of the lookback window that precedes the product's history. It lets
    the regressions distinguish missing promotion history from an absence of promotions.
    """
    product_window = Window.partitionBy("material_id")
    age_weeks = col("week") - F.min("week").over(product_window)
    lookback_window = product_window.orderBy("week").rangeBetween(-stock_weeks, -1)
    line_count = col("line_count")
    level = col("level")
    depth = safe_divide("depth_sum", line_count)
    rival_depth_sum = col("category_depth_sum") - col("depth_sum")
    return product_weeks.join(
        _aggregate_category_weeks(product_weeks), ["categoria", "week"]
    ).select(
        *PRODUCT_WEEK_KEYS,
        "categoria",
        depth.alias("week_depth"),
        zeroifnull(
            safe_divide(rival_depth_sum, col("category_lines") - line_count)
        ).alias("rival_depth"),
        (zeroifnull(F.sum(depth).over(lookback_window)) / stock_weeks).alias(
            "past_depth"
        ),
        log(level).alias("season"),
        "season_depth",
        "market_swing",
        "early_edge",
        "late_edge",
        greatest(1 - age_weeks / stock_weeks, lit(0)).alias("unknown_past"),
        line_count.alias("orders"),
        (
            level
            * F.sum(line_count).over(product_window)
            / F.sum(level).over(product_window)
        ).alias("usual"),
    )


def _build_order_size_panel(lines: DataFrame) -> DataFrame:
    """Compute mean log line volume and its regressors per customer, product and week."""
    regressors = (
        avg(name).alias(name)
        for name in (*EFFECTS["size"], "list_price", *CONTROL_VARIABLES)
    )
    return lines.groupBy("categoria", "cliente_id", *PRODUCT_WEEK_KEYS).agg(
        *regressors, avg(log("hl")).alias("outcome"), F.count("*").alias("weight")
    )


def _fit_discount_responses(
    panel: DataFrame, model: str, entity_keys: Sequence[str], *controls: str
) -> DataFrame:
    """Fit discount `slopes` and `covariances` per category, in a struct named after the model.

    Each slope applies to a category's entire volume, which amplifies any noise. It is therefore
    shrunk by the share of its magnitude that sampling error alone would explain.
    """
    regressors = list(EFFECTS[model])
    fitted = fit_fixed_effects(
        panel,
        ["categoria"],
        entity_keys,
        "week",
        [*regressors, *controls, "outcome"],
        RIDGE_PENALTY,
    )

    def shrink_slope(index: int) -> Column:
        slope = col("coefficients")[index]
        return slope * clamp(
            1 - safe_divide(col("covariances")[index][index], slope * slope), 0, 1
        )

    own_variations = (
        col("variation")[i]
        for i, name in enumerate(regressors)
        if name in OWN_DISCOUNT_COLUMNS
    )
    response = struct(
        array(*map(shrink_slope, range(len(regressors)))).alias("slopes"),
        "covariances",
        col("times").alias("weeks"),
        (sum(own_variations) > NEGLIGIBLE_VARIATION).alias("varied"),
    )
    return fitted.select("categoria", response.alias(model))


def _estimation_status() -> Column:
    weeks = least(*(zeroifnull(f"{model}.weeks") for model in EFFECTS))
    return (
        when(weeks < MIN_WEEKS, "too_few_weeks")
        .when(col("size.varied") | col("frequency.varied"), "estimated")
        .otherwise("no_variation")
    )


def _attribute_uplift(lines: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Compute actual sales, the no-discount baseline and the uplift breakdown for each group.

    `<amount>_per_<regressor>` is the net uplift's derivative with respect to the regressor's slope.
    """
    # Effect of each discount type on a line's log volume.
    effects = defaultdict(int)
    for model, regressors in EFFECTS.items():
        for i, (regressor, output_column) in enumerate(regressors.items()):
            effects[output_column] += col(model)[i] * col(regressor)
    total_effect = col("combined")
    volume = col("hl")
    baseline_ratio = exp(-total_effect)
    # Allocate the uplift across discount types in proportion to their effects.
    uplift_per_effect = volume * coalesce(
        try_divide(-expm1(-total_effect), total_effect), lit(1)
    )
    baselines = {
        "hl": volume * baseline_ratio,
        "maco": (col("maco") + col("discount_spend")) * baseline_ratio,
    }
    return aggregate_lines(
        lines.withColumn("combined", sum(effects.values())),
        keys,
        [],
        *totals("hl", "maco", "discount_spend"),
        sum_or_zero("hl", col("discount_spend") > 0).alias("discounted_hl"),
        F.sum(baselines["hl"]).alias("baseline_hl"),
        *(
            F.sum(uplift_per_effect * effect).alias(name)
            for name, effect in effects.items()
        ),
        *(
            F.sum(col(name) - baseline).alias(f"net_uplift_{name}")
            for name, baseline in baselines.items()
        ),
        *(
            F.sum(baseline * col(regressor)).alias(f"{name}_per_{regressor}")
            for name, baseline in baselines.items()
            for regressor in EFFECTS["size"] | EFFECTS["frequency"]
        ),
    )


def _standard_error(amount: str) -> Column:
    """Compute a net uplift's standard error from the slope covariances using the delta method."""
    terms = (
        col(f"{amount}_per_{regressor_i}")
        * col(f"{model}.covariances")[i][j]
        * col(f"{amount}_per_{regressor_j}")
        for model, regressors in EFFECTS.items()
        for (i, regressor_i), (j, regressor_j) in itertools.product(
            enumerate(regressors), repeat=2
        )
    )
    return sqrt(F.abs(sum(terms)))


def promotion_uplift(
    spark: SparkSession, source: Source, *, stock_weeks: int = 8
) -> DataFrame:
    """Estimate volume and margin uplift from promotions and combos, by year, category and channel.

    `baseline_hl` is the estimated volume without them. The difference, `net_uplift_hl`, is the sum
    of direct gains (`promotion_hl`, `combo_hl`), cannibalization (`other_products_hl`) and the dip
    over the following `stock_weeks` (`other_weeks_hl`); the last two are negative for lost sales.
    `net_uplift_maco` is the incremental margin over the baseline, net of discount spend.

    Each net metric has a standard error, `..._se`; values within two standard errors of zero are
    not significant. Rows in a category share slopes, so sum their errors linearly; across
    categories, sum them in quadrature. `status` is 'estimated', or the reason all estimates are
    null: 'too_few_weeks' of repeat purchases, or 'no_variation' in the category's discounts.
    """
    tables = Tables(spark, source)
    lines = _add_discount_depths(tables.sales)
    product_weeks = materialize(
        _aggregate_product_weeks(lines, tables.sku_master), "product-weeks"
    )
    calendar = materialize(
        _build_promotion_calendar(product_weeks, stock_weeks), "promotion-calendar"
    )
    lines = join_small_lookup(
        lines, calendar.drop("orders", "usual"), PRODUCT_WEEK_KEYS, "inner"
    )

    frequency_panel = calendar.withColumns(
        {"outcome": safe_divide("orders", "usual"), "weight": col("usual")}
    )
    size_fit = _fit_discount_responses(
        _build_order_size_panel(lines),
        "size",
        ["cliente_id", "material_id"],
        "list_price",
        *CONTROL_VARIABLES,
    )
    frequency_fit = _fit_discount_responses(
        frequency_panel, "frequency", ["material_id"], *CONTROL_VARIABLES
    )
    responses = materialize(size_fit.join(frequency_fit, "categoria"), "responses")
    slopes = responses.filter(_estimation_status() == "estimated").select(
        "categoria", *(col(f"{model}.slopes").alias(model) for model in EFFECTS)
    )

    keys = [year_start("fecha_venta").alias("ano"), "categoria", "cliente_id"]
    customer_uplift = _attribute_uplift(
        join_small_lookup(lines, slopes, ["categoria"]), keys
    )
    metric_dtypes = dict(customer_uplift.dtypes[len(keys) :])
    return (
        customer_uplift.join(
            get_current_customers(tables.customers, "canal"), "cliente_id", "left"
        )
        .groupBy("ano", "categoria", "canal")
        .agg(
            *(
                F.sum(name).cast(dtype).alias(name)
                for name, dtype in metric_dtypes.items()
            )
        )
        .join(responses, "categoria", "left")
        .select(
            year_label("ano").alias("ano"),
            "categoria",
            "canal",
            _estimation_status().alias("status"),
            *(name for name in metric_dtypes if "_per_" not in name),
            *(
                _standard_error(name).alias(f"net_uplift_{name}_se")
                for name in ("hl", "maco")
            ),
            share_of_total("net_uplift_maco", "discount_spend").alias(
                "return_on_spend"
            ),
        )
    )
