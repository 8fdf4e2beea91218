"""Sales models: staging views, and marts on revenue by month, on the value of each customer and on who comes back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemark.operators.warehouse import Warehouse
from lakemark.plans.sales_jobs import core_star
from lakemark.plans.sales_star import STAGED_COLUMNS, SalesStar

MONEY = "decimal(20,2)"


def mart_sales_monthly(star: SalesStar) -> DataFrame:
    """Rows, units, revenue and buyers per month, channel and product category.

    Sales without a match in the calendar, the channels or the products drop
    out.  ``total_sold_year_before`` is the revenue of the same month, channel
    and category one year earlier, read off the sums themselves.
    """
    matched = (star.fact.select("time_id", "channel_id", "prod_id", "cust_id", "quantity_sold", "amount_sold")
               .join(star.times.select("time_id", "calendar_year", "calendar_month_number"), "time_id")
               .join(star.channels.select("channel_id", "channel_desc"), "channel_id")
               .join(star.products.select("prod_id", "prod_category"), "prod_id"))
    months = matched.groupBy(F.col("calendar_year").cast("bigint"), F.col("calendar_month_number").cast("bigint"),
                             "channel_desc", "prod_category").agg(
        F.count("*").alias("sales_rows"),
        F.sum("quantity_sold").cast(MONEY).alias("quantity_sold"),
        F.sum("amount_sold").cast(MONEY).alias("total_sold"),
        F.count_distinct("cust_id").alias("customers"))
    year_before = Window.partitionBy("calendar_month_number", "channel_desc", "prod_category") \
        .orderBy("calendar_year").rangeBetween(-1, -1)
    return months.withColumn("total_sold_year_before", F.max("total_sold").over(year_before))


def mart_customer_value(star: SalesStar) -> DataFrame:
    """First and last sale, sale days, revenue and favourite category of every customer.

    Customers without sales have a row too.  The favourite is the category
    with the highest revenue; categories without any amount come last, and
    ties go to the first name.
    """
    totals = star.fact.groupBy("cust_id").agg(
        F.min("time_id").alias("first_sale"), F.max("time_id").alias("last_sale"),
        F.count_distinct("time_id").alias("sale_days"), F.sum("amount_sold").cast(MONEY).alias("total_sold"))
    spent = (star.fact.groupBy("cust_id", "prod_id").agg(F.sum("amount_sold").alias("spent"))
             .join(star.products.select("prod_id", "prod_category"), "prod_id")
             .groupBy("cust_id", "prod_category").agg(F.sum("spent").alias("spent")))
    favourites = spent.groupBy("cust_id").agg(
        F.min(F.struct(F.col("spent").isNull(), -F.col("spent"), "prod_category")).alias("best")) \
        .select("cust_id", F.col("best.prod_category").alias("top_category"))
    return star.customers.select("cust_id").join(totals, "cust_id", "left").join(favourites, "cust_id", "left").select(
        F.col("cust_id").cast("bigint").alias("cust_id"), "first_sale", "last_sale",
        F.coalesce("sale_days", F.lit(0)).cast("bigint").alias("sale_days"), "total_sold", "top_category")


def mart_customer_cohorts(star: SalesStar) -> DataFrame:
    """Of the customers who first bought in a month: how many bought in each month since, and for how much.

    Every sale with a day counts as buying, returns included.  Sales are
    first summed per customer and month, so a frequent customer is a few rows
    from then on.
    """
    months = star.fact.where("time_id is not null").groupBy("cust_id", F.to_date(F.trunc("time_id", "month")).alias("month")) \
        .agg(F.sum("amount_sold").alias("sold"))
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_id"))) \
        .groupBy("cohort_month", "month").agg(F.count("*").alias("customers"), F.sum("sold").cast(MONEY).alias("total_sold"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return cohorts.select(
        "cohort_month", later.cast("bigint").alias("months_after"),
        F.max(F.when(later == 0, F.col("customers"))).over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "customers", "total_sold")


# The columns of each hierarchy, from its first level down.
CUBE_HIERARCHIES = {
    "time": ("calendar_year", "calendar_quarter_number", "calendar_month_number"),
    "product": ("prod_category", "prod_subcategory"),
    "channel": ("channel_class", "channel_desc"),
}


# Bits for the number of a hierarchy's member within the number of a cell.
MEMBER_BITS = 20


def hierarchy_members(dimension: DataFrame, columns: tuple[str, ...]) -> tuple[list[tuple], list[tuple]]:
    """The numbered members of a hierarchy, from the total down, and the lineage of each lowest member.

    A member is its number, its level and its values, NULL below the level.  A
    lineage is the values of a lowest member and the numbers of it and of all
    above it.  Both are as long as the list of distinct names.
    """
    numbers: dict[tuple, int] = {(): 0}
    lineages = []
    for path in map(tuple, dimension.select(*columns).distinct().collect()):
        lineages.append((*path, [numbers.setdefault(path[:depth], len(numbers)) for depth in range(len(path), -1, -1)]))
    if len(numbers) >> MEMBER_BITS:
        raise ValueError(f"{', '.join(columns)}: {len(numbers)} members are too many for a cube")
    return [(number, len(path), *path, *[None] * (len(columns) - len(path))) for path, number in numbers.items()], lineages


def _lifted(shift: int, lineages: dict[int, list[int]]) -> Callable[[Column], Column]:
    """From a cell to itself and those above it in the hierarchy whose number starts at bit ``shift``."""
    depth = max(map(len, lineages.values()), default=1)
    table = F.lit([n for k in range(max(lineages, default=0) + 1) for n in lineages.get(k, [0] * depth)])

    def lift(cell: Column) -> Column:
        own = F.shiftright(cell, shift).bitwiseAND(F.lit((1 << MEMBER_BITS) - 1))
        return F.transform(F.slice(table, (own * depth + 1).cast("int"), depth),
                           lambda n: cell + F.shiftleft(n.cast("bigint") - own, shift))
    return lift


def mart_sales_cube(star: SalesStar) -> DataFrame:
    """Rows, units, revenue and buyers at every level of the calendar, the products and the channels.

    Each level adds a column of its hierarchy; level 0 has none.  Columns that
    a level leaves out are NULL, so the level tells a total from a value that
    is itself NULL.  Sales without a match drop out.

    A cell of the cube is a number made of one member of each hierarchy.  Each
    buyer's lowest cells are gathered in one row, which lists the cells above
    them once each; so buyers are counted exactly, and only the counts of cells
    are shuffled for the higher levels, not buyers.
    """
    spark = star.fact.sparkSession
    sources = {"time": (star.times, "time_id"), "product": (star.products, "prod_id"), "channel": (star.channels, "channel_id")}
    matched, cell, members, lineages = star.fact, F.lit(0).cast("bigint"), {}, {}
    for place, (name, (dimension, key)) in enumerate(sources.items()):
        columns = CUBE_HIERARCHIES[name]
        typed = dimension.select(key, *[F.col(c).cast("bigint").alias(c) if name == "time" else c for c in columns])
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in typed.schema.fields[1:])
        rows, found = hierarchy_members(typed, columns)
        members[name] = spark.createDataFrame(rows, f"{name} bigint, {name}_level bigint, {fields}")
        lineages[place] = {path[-1][0]: path[-1] for path in found}
        lowest = spark.createDataFrame([(*path[:-1], path[-1][0]) for path in found], f"{fields}, {name} bigint")
        same = [typed[c].eqNullSafe(lowest[c]) for c in columns]
        numbered = typed.join(F.broadcast(lowest), same).select(typed[key], name)
        matched = matched.join(F.broadcast(numbered), key)
        cell = cell + F.shiftleft(F.col(name), place * MEMBER_BITS)

    def with_cells_above(cells: Column) -> Column:
        for place, above in lineages.items():
            cells = F.array_distinct(F.flatten(F.transform(cells, _lifted(place * MEMBER_BITS, above))))
        return cells

    matched = matched.withColumn("cell", cell)
    sums = matched.groupBy("cell").agg(F.count("*").alias("rows"), F.sum("quantity_sold").alias("units"),
                                       F.sum("amount_sold").alias("sold"))
    # A fixed number of partitions: these rows are few bytes but much work, so small ones must not be merged.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buyers = matched.where("cust_id is not null").select("cust_id", "cell").repartition(tasks, "cust_id").groupBy("cust_id").agg(F.collect_set("cell").alias("cells"))
    cube = sums.select(F.explode(with_cells_above(F.array("cell"))).alias("cell"), "rows", "units", "sold") \
        .unionByName(buyers.select(F.explode(with_cells_above(F.col("cells"))).alias("cell"), F.lit(1).alias("buyer")),
                     allowMissingColumns=True) \
        .groupBy("cell").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("sales_rows"), F.sum("units").cast(MONEY).alias("quantity_sold"),
                             F.sum("sold").cast(MONEY).alias("total_sold"), F.count("buyer").alias("customers"))
    for place, name in enumerate(sources):
        number = F.shiftright("cell", place * MEMBER_BITS).bitwiseAND(F.lit((1 << MEMBER_BITS) - 1))
        cube = cube.withColumn(name, number).join(F.broadcast(members[name]), name)
    return cube.select(*[c for name, own in CUBE_HIERARCHIES.items() for c in (f"{name}_level", *own)],
                       "sales_rows", "quantity_sold", "total_sold", "customers")


STAGING_MODELS = ("channels", "customers", "products", "times", "sales")


def sales_transform_job(wh: Warehouse) -> list[tuple[str, int]]:
    """Build the sales models after a load; one (model, rows) each.

    The staging models are views over the staging tables, the marts tables
    built from the core star.
    """
    wh.create_schemas()
    counts = []
    for table in STAGING_MODELS:
        columns = ", ".join("to_date(time_id) AS time_id" if c == "time_id" else c for c in STAGED_COLUMNS[table])
        wh.create_view("models", f"stg_sales_{table}", f"SELECT {columns} FROM {wh.name('staging', table)}")
        counts.append((f"stg_sales_{table}", wh.table("models", f"stg_sales_{table}").count()))
    star = core_star(wh)
    return counts + [(mart.__name__, wh.replace_table("models", mart.__name__, mart(star)))
                     for mart in (mart_sales_monthly, mart_customer_value)]


# Reference SQL (DuckDB dialect) over the source tables registered as views.
MART_SALES_MONTHLY_SQL = """
WITH months AS (
  SELECT CAST(t.CALENDAR_YEAR AS BIGINT) AS calendar_year, CAST(t.CALENDAR_MONTH_NUMBER AS BIGINT) AS calendar_month_number,
         c.CHANNEL_DESC AS channel_desc, p.PROD_CATEGORY AS prod_category, COUNT(*) AS sales_rows,
         CAST(SUM(s.QUANTITY_SOLD) AS DECIMAL(20,2)) AS quantity_sold,
         CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold, COUNT(DISTINCT s.CUST_ID) AS customers
  FROM sh_sales s
  JOIN sh_times t ON CAST(t.TIME_ID AS DATE) = CAST(s.TIME_ID AS DATE)
  JOIN sh_channels c ON c.CHANNEL_ID = s.CHANNEL_ID
  JOIN sh_products p ON p.PROD_ID = s.PROD_ID
  GROUP BY ALL)
SELECT m.*, b.total_sold AS total_sold_year_before
FROM months m LEFT JOIN months b
  ON b.calendar_year = m.calendar_year - 1 AND b.calendar_month_number = m.calendar_month_number
  AND b.channel_desc = m.channel_desc AND b.prod_category = m.prod_category
"""

MART_CUSTOMER_VALUE_SQL = """
WITH categories AS (
  SELECT s.CUST_ID, p.PROD_CATEGORY, SUM(s.AMOUNT_SOLD) AS spent
  FROM sh_sales s JOIN sh_products p ON p.PROD_ID = s.PROD_ID GROUP BY ALL),
favourites AS (
  SELECT * FROM categories
  QUALIFY ROW_NUMBER() OVER (PARTITION BY CUST_ID ORDER BY spent DESC NULLS LAST, PROD_CATEGORY) = 1),
totals AS (
  SELECT CUST_ID, MIN(CAST(TIME_ID AS DATE)) AS first_sale, MAX(CAST(TIME_ID AS DATE)) AS last_sale,
         COUNT(DISTINCT CAST(TIME_ID AS DATE)) AS sale_days, CAST(SUM(AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
  FROM sh_sales GROUP BY CUST_ID)
SELECT CAST(c.CUST_ID AS BIGINT) AS cust_id, t.first_sale, t.last_sale,
       COALESCE(t.sale_days, 0) AS sale_days, t.total_sold, f.PROD_CATEGORY AS top_category
FROM sh_customers c LEFT JOIN totals t USING (CUST_ID) LEFT JOIN favourites f USING (CUST_ID)
"""

MART_CUSTOMER_COHORTS_SQL = """
WITH bought AS (
  SELECT CUST_ID, date_trunc('month', TIME_ID) AS month, AMOUNT_SOLD,
         date_trunc('month', MIN(TIME_ID) OVER (PARTITION BY CUST_ID)) AS cohort
  FROM sh_sales WHERE TIME_ID IS NOT NULL),
sizes AS (SELECT cohort, COUNT(DISTINCT CUST_ID) AS cohort_customers FROM bought GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, datediff('month', cohort, month) AS months_after, cohort_customers,
       COUNT(DISTINCT CUST_ID) AS customers, CAST(SUM(AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
FROM bought JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_customers
"""

MART_SALES_CUBE_SQL = """
SELECT 3 - GROUPING(CALENDAR_YEAR) - GROUPING(CALENDAR_QUARTER_NUMBER) - GROUPING(CALENDAR_MONTH_NUMBER) AS time_level,
       CAST(CALENDAR_YEAR AS BIGINT) AS calendar_year, CAST(CALENDAR_QUARTER_NUMBER AS BIGINT) AS calendar_quarter_number,
       CAST(CALENDAR_MONTH_NUMBER AS BIGINT) AS calendar_month_number,
       2 - GROUPING(PROD_CATEGORY) - GROUPING(PROD_SUBCATEGORY) AS product_level,
       PROD_CATEGORY AS prod_category, PROD_SUBCATEGORY AS prod_subcategory,
       2 - GROUPING(CHANNEL_CLASS) - GROUPING(CHANNEL_DESC) AS channel_level,
       CHANNEL_CLASS AS channel_class, CHANNEL_DESC AS channel_desc, COUNT(*) AS sales_rows,
       CAST(SUM(QUANTITY_SOLD) AS DECIMAL(20,2)) AS quantity_sold,
       CAST(SUM(AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold, COUNT(DISTINCT CUST_ID) AS customers
FROM sh_sales s
JOIN sh_times t ON CAST(t.TIME_ID AS DATE) = CAST(s.TIME_ID AS DATE)
JOIN sh_channels c ON c.CHANNEL_ID = s.CHANNEL_ID
JOIN sh_products p ON p.PROD_ID = s.PROD_ID
GROUP BY ROLLUP (CALENDAR_YEAR, CALENDAR_QUARTER_NUMBER, CALENDAR_MONTH_NUMBER),
         ROLLUP (PROD_CATEGORY, PROD_SUBCATEGORY), ROLLUP (CHANNEL_CLASS, CHANNEL_DESC)
HAVING COUNT(*) > 0
"""

SALES_TRANSFORM_JOB_SQL = f"""
SELECT 'stg_sales_channels' AS model, COUNT(*) AS rows FROM sh_channels
UNION ALL SELECT 'stg_sales_customers', COUNT(*) FROM sh_customers
UNION ALL SELECT 'stg_sales_products', COUNT(*) FROM sh_products
UNION ALL SELECT 'stg_sales_times', COUNT(*) FROM sh_times
UNION ALL SELECT 'stg_sales_sales', COUNT(*) FROM sh_sales
UNION ALL SELECT 'mart_sales_monthly', COUNT(*) FROM ({MART_SALES_MONTHLY_SQL})
UNION ALL SELECT 'mart_customer_value', COUNT(*) FROM ({MART_CUSTOMER_VALUE_SQL})
"""
