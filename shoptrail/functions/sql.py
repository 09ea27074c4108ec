"""DuckDB SQL equivalents of the shared column expressions, used by each package's ``sql`` module.

Those modules define simple reference queries that provide the expected results for tests.
They require the dataset's tables to be registered as views and the time zone to be UTC.
"""

VIEWS = "count(*) FILTER (event_type = 'view')"
CARTS = "count(*) FILTER (event_type = 'cart')"
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
FUNNEL_COUNTS = f"{VIEWS} AS views, {CARTS} AS carts, {PURCHASES} AS purchases"
CONVERSION_RATE = f"{PURCHASES} / nullif({VIEWS}, 0)"

REVENUE = "sum(if(event_type = 'purchase', price, 0))::DECIMAL(22,2)"
REVENUE_OR_ZERO = f"coalesce({REVENUE}, 0)::DECIMAL(22,2)"

# Computed in integer millionths because DuckDB averages decimals as floats.
AVERAGE_PRICE = """(
    (sign(sum(price)) * (((abs(sum(price)) * 2000000)::HUGEINT + count(price))
                         // nullif(2 * count(price), 0)))::DECIMAL(18,0) * 0.000001
)::DECIMAL(14,6)"""

DATE_KEY = "strftime(event_date, '%Y%m%d')::INT"
TOP_CATEGORY = "string_split(category_code, '.')[1]"
CATEGORY_LEVELS = ", ".join(
    f"string_split(category_code, '.')[{n}] AS category_level_{n}" for n in range(1, 5)
)

LATEST_DAY = "(SELECT max(event_date) FROM silver_events)"
CALENDAR = """
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
           AS event_date
    FROM silver_events
"""

IN_OCTOBER = "event_date BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'"
IN_NOVEMBER = "event_date BETWEEN DATE '2019-11-01' AND DATE '2019-11-30'"
