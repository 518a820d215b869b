"""Business rules for log line validation and billing."""

from dataclasses import dataclass

# Providers with this id or higher are ad exchanges.
FIRST_EXCHANGE_ID = 100_000
# Only orders and creatives above this id are billed.
LAST_UNBILLED_ID = 200_000
# Prices are logged per this many impressions (CPM).
PRICE_UNIT = 1000
# `requestmode` values for impressions and clicks.
SHOW_MODE = 2
CLICK_MODE = 3


@dataclass(frozen=True)
class ParsingRules:
    """Options that differ between the standard and corrected parsing rules.

    Attributes:
        count_empty_last_fields: include trailing empty fields in a line's field count.
        accept_unreadable_prices: keep billable lines with an unparseable price, at zero cost.
        accept_garbled_dates: keep lines with an invalid date or hour.
        cost_as_missing_margin: default a missing margin to the record's cost instead of 0.
        audience_by_event: count new audience only for impressions and clicks, each under its own
            kind, with ids delimited in the key. Otherwise every record produces both keys, with
            ids concatenated without a delimiter.
    """

    count_empty_last_fields: bool
    accept_unreadable_prices: bool
    accept_garbled_dates: bool
    cost_as_missing_margin: bool
    audience_by_event: bool


# Rules used by stored reports. Use these when new results must be consistent with those reports.
STANDARD_RULES = ParsingRules(
    count_empty_last_fields=False,
    accept_unreadable_prices=False,
    accept_garbled_dates=True,
    cost_as_missing_margin=True,
    audience_by_event=False,
)
# Rules that fix the known inaccuracies of the standard rules.
CORRECTED_RULES = ParsingRules(
    count_empty_last_fields=True,
    accept_unreadable_prices=True,
    accept_garbled_dates=False,
    cost_as_missing_margin=False,
    audience_by_event=True,
)
