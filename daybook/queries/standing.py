"""Default dates, countries and tables for the standard reports and jobs."""

from datetime import date

from daybook.plans.dates import DateRange

RIDE_DAYS = DateRange(date(2021, 1, 1), date(2021, 7, 15))
RIDES_AS_OF = RIDE_DAYS.end

FIRST_LOAD_DAY = date(2024, 12, 1)
RUN_DATE = date(2025, 3, 10)

COUNTRIES = ["IN", "ID", "HK", "PK", "PH", "MY", "DE2"]
HOT_COUNTRY = "IN"

STAGING_TABLE = "huge_table"
TARGET_TABLE = "huge_table_parallel"
TARGET_COLUMNS = ["id", "created_at", "payload", "country", "amount"]
DATE_PARTITION_COLUMNS = ["created_at"]
