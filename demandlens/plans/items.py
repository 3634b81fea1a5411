"""Menu-item analytics: live sales lines, the per-item performance table, top items per
outlet, category-by-season revenue shares, monthly item trends, name codes and the item
classifier.

Live lines are the distinct ``bill_lines`` rows that are not voided, belong to a paid
cleaned bill, and whose trimmed, upper-cased code is a menu item. Plan notes: the lines
are hash-partitioned by ``bill_id`` once; the de-duplication and the join with paid
bills (themselves resolved by ``bill_id``) reuse that partitioning, so the largest
table is shuffled once. Item aggregates combine map-side, which keeps the house drink
(a tenth of all lines) from landing on one reducer; distinct bill counts are first
reduced by (item, bill).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.calendar import month_start, season_name
from demandlens.functions.columns import change_ratio, norm_key, safe_ratio
from demandlens.operators.encoding import category_codes, hash_split, one_hot, one_hot_text
from demandlens.operators.spine import date_spine
from demandlens.sources.bills import clean_bills, paid_bills
from demandlens.sources.storage import ensure_checkpoint_dir, keep_table
from demandlens.sources.tables import Tables

# The seven menu categories in their canonical spelling.
CATEGORIES = ("Beverage", "Bread", "Dessert", "Main Course", "Side", "Starter", "Thali")


def canonical_category(c: str = "category"):
    """Trimmed category matched case-insensitively to :data:`CATEGORIES`; other values
    are kept trimmed."""
    table = F.create_map(*[x for cat in CATEGORIES for x in (F.lit(cat.lower()), F.lit(cat))])
    return F.coalesce(F.try_element_at(table, norm_key(c)), F.trim(F.col(c)))


def menu(menu_items: DataFrame) -> DataFrame:
    """Menu items with the canonical category."""
    return menu_items.select(
        "item_code", "item_name", canonical_category().alias("category"), "is_veg", "list_price"
    )


def live_lines(bill_lines: DataFrame, clean: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Distinct, non-voided lines of paid cleaned bills, matched to menu items.

    Returns ``bill_id, outlet_id, biz_date, item_code, quantity, line_amount``.
    """
    lines = (
        bill_lines.repartition("bill_id")
        .dropDuplicates()
        .where(~F.col("voided"))
        .select("bill_id", F.upper(F.trim("item_code")).alias("item_code"), "quantity", "line_amount")
    )
    paid = paid_bills(clean).select("bill_id", "outlet_id", "biz_date")
    matched = lines.join(paid, "bill_id").join(menu_items.select("item_code"), "item_code", "left_semi")
    return matched.select("bill_id", "outlet_id", "biz_date", "item_code", "quantity", "line_amount")


def item_performance(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """One row per menu item, unsold items included: quantity, revenue, distinct bills,
    average price (NULL at zero quantity), name, canonical category and veg flag."""
    sales = lines.groupBy("item_code").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("line_amount").cast("double").alias("total_revenue"),
        F.countDistinct("bill_id").cast("long").alias("total_orders"),
    )
    out = menu(menu_items).join(sales, "item_code", "left")
    return out.select(
        "item_code",
        "item_name",
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce("total_revenue", F.lit(0.0)).cast("double").alias("total_revenue"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        safe_ratio(F.coalesce("total_revenue", F.lit(0.0)), F.coalesce("total_quantity", F.lit(0))).alias("avg_price"),
        "category",
        "is_veg",
    )


def top_items_per_outlet(lines: DataFrame, k: int = 15) -> DataFrame:
    """Each outlet's ``k`` highest-revenue items (ties: smaller item code), ranked from 1.

    Revenue is aggregated to (outlet, item) first, so the window holds one row per item
    sold at the outlet."""
    rev = lines.groupBy("outlet_id", "item_code").agg(F.sum("line_amount").cast("double").alias("revenue"))
    w = Window.partitionBy("outlet_id").orderBy(F.col("revenue").desc(), F.col("item_code"))
    ranked = rev.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("outlet_id", "rank", "item_code", "revenue")


def category_season_share(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Chain-wide revenue and quantity per category and season, with the category's share
    of the season's revenue."""
    cats = menu(menu_items).select("item_code", "category")
    g = (
        lines.join(cats, "item_code")
        .groupBy("category", season_name("biz_date").alias("season"))
        .agg(
            F.sum("line_amount").cast("double").alias("revenue"),
            F.sum("quantity").cast("long").alias("quantity"),
        )
    )
    total = F.sum("revenue").over(Window.partitionBy("season"))
    return g.withColumn("share", safe_ratio(F.col("revenue"), total))


def item_monthly_trend(
    lines: DataFrame, menu_items: DataFrame, start: str = "2020-01-01", end: str = "2024-12-01"
) -> DataFrame:
    """Monthly quantity and revenue per menu item over a gap-free month spine, with the
    same month a year earlier and the year-over-year change."""
    monthly = lines.groupBy("item_code", month_start("biz_date").alias("month")).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_amount").cast("double").alias("revenue"),
    )
    spine = date_spine(
        menu_items.select("item_code"), F.to_date(F.lit(start)), F.to_date(F.lit(end)), "month", "1 month"
    )
    filled = spine.join(monthly, ["item_code", "month"], "left").select(
        "item_code",
        "month",
        F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"),
        F.coalesce("revenue", F.lit(0.0)).cast("double").alias("revenue"),
    )
    lag = F.lag("quantity", 12).over(Window.partitionBy("item_code").orderBy("month"))
    out = filled.withColumn("quantity_lag_12m", lag)
    return out.withColumn("yoy_change", change_ratio("quantity", "quantity_lag_12m"))


def distinct_menu_names(bill_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Sorted distinct names of menu items on any bill line (voided and unpaid included)."""
    codes = bill_lines.select(F.upper(F.trim("item_code")).alias("item_code")).distinct()
    named = menu_items.join(codes, "item_code", "left_semi")
    return named.select("item_name").where(F.col("item_name").isNotNull()).distinct().orderBy("item_name")


# --------------------------------------------------------------------------- jobs


def category_mix_per_bill(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Per outlet-month and menu category: the paid bills holding at least one live line
    of the category, the month's bills with any live menu line, and their share.

    Lines arrive partitioned by bill id, so each bill's set of categories (at most the
    number of menu categories) is gathered without a further shuffle; the month total
    rides along as one extra marked row per bill, so one aggregate yields both counts.
    """
    cats = lines.join(menu(menu_items).select("item_code", "category"), "item_code")
    per_bill = cats.groupBy("bill_id", "outlet_id", month_start("biz_date").alias("month")).agg(
        F.collect_set("category").alias("cats")
    )
    marks = F.concat(
        F.transform("cats", lambda c: F.struct(c.alias("category"), F.lit(False).alias("is_total"))),
        F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(True).alias("is_total"))),
    )
    counts = (
        per_bill.select("outlet_id", "month", F.explode(marks).alias("m"))
        .groupBy("outlet_id", "month", "m.category", "m.is_total")
        .agg(F.count(F.lit(1)).cast("long").alias("bills"))
    )
    month_bills = F.max(F.when(F.col("is_total"), F.col("bills"))).over(Window.partitionBy("outlet_id", "month"))
    out = counts.withColumn("month_bills", month_bills).where(~F.col("is_total"))
    return out.select(
        "outlet_id", "month", "category", "bills", "month_bills",
        safe_ratio("bills", "month_bills").alias("share"),
    )


def pair_affinity(lines: DataFrame) -> DataFrame:
    """How often two items share a bill, and how far that exceeds chance.

    Bills with the same set of items are counted together first, so pairs are formed once
    per distinct basket; a basket holds at most the menu. An item paired with itself gives
    the bills that hold it.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    held = lines.where(F.col("quantity") > 0).groupBy("bill_id").agg(F.sort_array(F.collect_set("item_code")).alias("items"))
    baskets = held.groupBy("items").agg(F.count(F.lit(1)).alias("bills")).checkpoint()
    all_bills = baskets.agg(F.coalesce(F.sum("bills"), F.lit(0))).first()[0]
    partners = lambda a, at: F.transform(F.slice("items", at + 1, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("items", partners))).alias("pair"), "bills")
    counts = pairs.groupBy(F.col("pair.a").alias("item_a"), F.col("pair.b").alias("item_b")).agg(
        F.sum("bills").alias("bills_together")
    )
    alone = F.when(F.col("item_a") == F.col("item_b"), F.col("bills_together"))
    both = counts.withColumns(
        {f"bills_{x}": F.max(alone).over(Window.partitionBy(f"item_{x}")) for x in ("a", "b")}
    ).where(F.col("item_a") != F.col("item_b"))
    return both.withColumns(
        {
            "confidence_ab": F.col("bills_together") / F.col("bills_a"),
            "confidence_ba": F.col("bills_together") / F.col("bills_b"),
            "lift": F.col("bills_together") / F.col("bills_a") * all_bills / F.col("bills_b"),
        }
    )


def _lines(t: Tables) -> DataFrame:
    return live_lines(t.bill_lines, clean_bills(t.bills, t.outlets), t.menu_items)


def run_item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-item sales table from paid bills' live lines."""
    t = Tables(spark, root)
    return item_performance(_lines(t), t.menu_items)


def run_top_items_per_outlet(spark: SparkSession, root: str) -> DataFrame:
    """Each outlet's 15 highest-revenue items."""
    return top_items_per_outlet(_lines(Tables(spark, root)))


def run_category_season_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share of each category within each season."""
    t = Tables(spark, root)
    return category_season_share(_lines(t), t.menu_items)


def run_item_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly item quantities with year-over-year change."""
    t = Tables(spark, root)
    return item_monthly_trend(_lines(t), t.menu_items)


def run_distinct_menu_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of menu items that appear on bill lines."""
    t = Tables(spark, root)
    return distinct_menu_names(t.bill_lines, t.menu_items)


def run_category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer code per distinct menu item name in sorted order."""
    return category_codes(Tables(spark, root).menu_items, "item_name").select("item_name", "code")


# --------------------------------------------------------------------------- classifier


def item_classification(
    items: DataFrame,
    codes: DataFrame,
    trees: int = 100,
    seed: int = 42,
    test_share: float = 0.2,
    max_depth: int = 30,
) -> DataFrame:
    """Predict each item's name from its sales figures and category with a random forest.

    Label: the item name's code (:func:`category_codes`), declared as a nominal column
    with every code so the forest knows all classes. Features: quantity, revenue, bills,
    average price (0 when unsold), veg flag (NULL as 0) and one indicator per category.
    Split by a seeded hash of the item code. Returns one row per test item with the actual
    and predicted names and whether they agree.
    """
    from pyspark.ml.classification import RandomForestClassifier

    from demandlens.operators.models import NODE_BATCH_MB
    from pyspark.ml.feature import VectorAssembler

    data = items.join(codes.withColumnRenamed("code", "label"), "item_name")
    data, vocab = one_hot(data, ["category"])
    cat_cols = [f"category_{v}" for v in vocab["category"]]
    data = data.withColumns(
        {
            "avg_price_f": F.coalesce(F.col("avg_price"), F.lit(0.0)),
            "is_veg_f": F.coalesce(F.col("is_veg").cast("int"), F.lit(0)).cast("double"),
        }
    )
    n_classes = codes.count()
    label_meta = {"ml_attr": {"type": "nominal", "num_vals": int(n_classes), "name": "label"}}
    data = data.withColumn("label", F.col("label").cast("double").alias("label", metadata=label_meta))
    features = ["total_quantity", "total_revenue", "total_orders", "avg_price_f", "is_veg_f", *cat_cols]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    data = hash_split(data, "item_code", test_share, seed)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    forest = RandomForestClassifier(
        numTrees=trees, seed=seed, maxDepth=max_depth, featureSubsetStrategy="sqrt",
        labelCol="label", featuresCol="features", maxBins=64, maxMemoryInMB=NODE_BATCH_MB,
    )
    model = forest.fit(train)
    scored = model.transform(test)
    names = codes.select(F.col("code").cast("double").alias("prediction"), F.col("item_name").alias("predicted"))
    out = scored.join(names, "prediction", "left").select(
        "item_code", F.col("item_name").alias("actual"), "predicted"
    )
    return out.withColumn("correct", F.col("actual").eqNullSafe(F.col("predicted")).cast("int"))


def accuracy(classified: DataFrame) -> DataFrame:
    """Classified and correctly classified items and their ratio, NULL without any item."""
    counts = classified.agg(
        F.count(F.lit(1)).alias("test_items"), F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("correct_items")
    )
    return counts.withColumn("accuracy", safe_ratio("correct_items", "test_items"))


def run_item_classification(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of the item classifier (accuracy = mean of ``correct``)."""
    t = Tables(spark, root)
    # Written first: encoding, fitting and scoring then read the few items, not the bill lines.
    items = keep_table(item_performance(_lines(t), t.menu_items), "item_performance")
    return item_classification(items, category_codes(t.menu_items, "item_name"))


def run_category_mix_per_bill(spark: SparkSession, root: str) -> DataFrame:
    """Share of each outlet-month's bills that hold each menu category."""
    t = Tables(spark, root)
    return category_mix_per_bill(_lines(t), t.menu_items)


def run_item_classification_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy of the item classifier."""
    return accuracy(run_item_classification(spark, root))


def run_item_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Menu items that are bought together."""
    return pair_affinity(_lines(Tables(spark, root)))


def run_item_table_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """The item table with every text column replaced by 0/1 columns."""
    return one_hot_text(keep_table(run_item_performance(spark, root), "item_performance"))
