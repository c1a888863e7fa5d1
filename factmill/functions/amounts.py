"""Parse monetary amounts from text into exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,2)"

_MULTIPLIERS = {
    "": 1,
    "k": 10**3,
    "thousand": 10**3,
    "million": 10**6,
    "billion": 10**9,
}
_AMOUNT_PATTERN = (
    rf"\A([$£€])([0-9]{{1,12}}(?:\.[0-9]{{1,2}})?)({'|'.join(_MULTIPLIERS)})\z"
)


def parse_amount(raw_amount: Column) -> list[Column]:
    """Parse ``currency`` and ``amount`` from a string without spaces, such as ``$2,500.5k``; null if unparseable."""
    normalized = F.replace(F.lower(raw_amount), F.lit(","))
    currency, number, unit = (
        F.regexp_extract(normalized, _AMOUNT_PATTERN, group) for group in (1, 2, 3)
    )
    multipliers = F.create_map(
        *(F.lit(item) for pair in _MULTIPLIERS.items() for item in pair)
    )
    amount = number.try_cast("decimal(14,2)") * multipliers[unit]
    return [
        F.nullif(currency, F.lit("")).alias("currency"),
        amount.cast(AMOUNT_TYPE).alias("amount"),
    ]
