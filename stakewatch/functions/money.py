"""Currency conversion to USD, and arithmetic that tolerates floating-point error in sums of doubles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# EUR amounts are divided by this value to convert them to USD.
EUR_DIVISOR = 1.1

# Name suffix of demo (play-money) games.
DEMO_SUFFIX = "-demo"

# Floating-point sums depend on summation order, so they are rounded before any comparison.
MONEY_DECIMALS = 6
RATIO_DECIMALS = 9


@dataclass(frozen=True)
class CurrencyConversion:
    """Rules for converting amounts to USD. Currency codes must match exactly; unsupported codes yield null."""

    keep_usd: bool
    eur_divisor: float = EUR_DIVISOR

    def dollars(self, amount_column: str) -> Column:
        """Convert ``amount_column`` to USD based on each row's ``currency_code``."""
        currency_code = F.col("currency_code")
        converted = F.when(
            currency_code == "EUR", F.col(amount_column) / self.eur_divisor
        )
        return (
            converted.when(currency_code == "USD", F.col(amount_column))
            if self.keep_usd
            else converted
        )

    def currency(self) -> Column:
        """Return ``USD`` for rows in a supported currency, otherwise null."""
        supported_codes = ["EUR", "USD"] if self.keep_usd else ["EUR"]
        return F.when(F.col("currency_code").isin(supported_codes), "USD")


# Default for the detector and the report. Note that even USD amounts become null.
EUR_ONLY = CurrencyConversion(keep_usd=False)
EUR_AND_USD = CurrencyConversion(keep_usd=True)


def convert_to_usd(
    bets: DataFrame, conversion: CurrencyConversion = EUR_AND_USD
) -> DataFrame:
    """Convert ``bet`` and ``win`` to USD and update ``currency_code``. No rows are dropped."""
    return bets.withColumns(
        {
            "bet": conversion.dollars("bet"),
            "win": conversion.dollars("win"),
            "currency_code": conversion.currency(),
        }
    )


def filter_settled_bets(bets: DataFrame) -> DataFrame:
    """Keep bets with a positive stake and a non-null ``win``."""
    return bets.filter((F.col("bet") > 0) & F.col("win").isNotNull())


def profit() -> Column:
    """Sum player profit over rows where both amounts are non-null. Negative when the house wins."""
    return F.sum(F.col("win") - F.col("bet"))


def money_totals() -> list[Column]:
    """Return the ``total_bet``, ``total_win`` and ``profit`` aggregate expressions."""
    return [
        F.sum("bet").alias("total_bet"),
        F.sum("win").alias("total_win"),
        profit().alias("profit"),
    ]


def round_money(amount: Column | str) -> Column:
    """Round an amount so that comparisons and rankings do not depend on summation order."""
    return F.round(amount, MONEY_DECIMALS)


def ratio(win: Column, bet: Column) -> Column:
    """Return ``win / bet``, or null if the stake is null or rounds to zero."""
    return F.when(F.abs(bet) >= 0.5 * 10**-MONEY_DECIMALS, win / bet)


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than floating-point error. False for null."""
    # Rounding a double requires a costly decimal conversion, so only round values near the threshold.
    tolerance = 10**-RATIO_DECIMALS
    return (
        F.when(value > threshold + tolerance, True)
        .when(value > threshold, F.round(value, RATIO_DECIMALS) > threshold)
        .otherwise(False)
    )


def is_demo(game_name: Column | None = None) -> Column:
    """Check whether a game is a demo (play-money) game. False for a null name."""
    game_name = F.col("game_name") if game_name is None else game_name
    return F.coalesce(game_name.endswith(DEMO_SUFFIX), F.lit(False))
