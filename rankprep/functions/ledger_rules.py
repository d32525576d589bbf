"""Booking revenue rules: supply margin, payable amounts, room nights, GMV and margin.

All rates live in a ``RateCard`` so a job can price bookings under another card. Vendor and
status matches are exact (case and spaces count) unless a rule says otherwise. A NULL input
only makes a result NULL when the formula chosen for that booking uses it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RateCard:
    # Supply margin as a share of grand total, for vendors paid a fixed commission.
    supply_share: dict[str, float] = field(default_factory=lambda: {"bkg": 0.0636, "ihg": 0.088})
    # Vendor whose margin is a share of (grand total - net amount - booking charges).
    shared_margin_vendor: str = "exp"
    shared_margin_share: float = 0.65
    # Divisor that removes the 18% tax from an amount.
    tax_divisor: float = 1.18
    # Payment modes paid at the hotel.
    pay_at_hotel: tuple[int, ...] = (1, 5)
    # The site's own contracts (matched ignoring case): hotel-paid tax adds to the net amount.
    inhouse_vendor: str = "inhouse"
    # Share of (vendor amount - commission) payable to each vendor.
    net_share: dict[str, float] = field(default_factory=lambda: {"bkg": 0.95, "ihg": 0.90, "tbo": 0.90, "exp": 0.91})
    # Preferred-list vendor: its share depends on whether the hotel is on the list.
    listed_vendor: str = "trust"
    listed_share: float = 0.85
    unlisted_share: float = 0.90
    # Status rules for room nights.
    confirmed_statuses: tuple[str, ...] = ("to deliver", "manual")
    confirmed_suffix: str = "reserved"
    cancelled_substring: str = "cancel"
    cancelled_suffix: str = "refund"
    # Country (matched in lower case) whose bookings are domestic.
    domestic_country: str = "india"


DEFAULT_RATES = RateCard()


def pay_at_hotel(paymode: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    return paymode.isin(*rates.pay_at_hotel)


def hotel_tax(pah_tax: Column) -> Column:
    return F.coalesce(pah_tax, F.lit(0.0))


def supply_margin(vendor: Column, paymode: Column, grand_total: Column, netamt: Column,
                  bookingcharges: Column, pah_tax: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    net = F.when((F.lower(vendor) == F.lit(rates.inhouse_vendor)) & pay_at_hotel(paymode, rates),
                 netamt + hotel_tax(pah_tax)).otherwise(netamt)
    result = None
    for name, share in rates.supply_share.items():
        branch = vendor == F.lit(name)
        value = grand_total * F.lit(share)
        result = F.when(branch, value) if result is None else result.when(branch, value)
    shared = ((grand_total - netamt - bookingcharges) * F.lit(rates.shared_margin_share)) / F.lit(rates.tax_divisor)
    branch = vendor == F.lit(rates.shared_margin_vendor)
    result = F.when(branch, shared) if result is None else result.when(branch, shared)
    return result.otherwise((grand_total - net - bookingcharges) / F.lit(rates.tax_divisor))


def final_amount(paymode: Column, netamt: Column, pah_tax: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    return F.when(pay_at_hotel(paymode, rates), netamt + hotel_tax(pah_tax)).otherwise(netamt)


def final_net_amount(vendor: Column, listed: Column, vendor_amount: Column, taxes: Column,
                     bookingcharges: Column, final_amt: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    """Amount payable to the vendor; ``listed`` is true when the hotel is on the preferred list."""
    commission = taxes - bookingcharges

    def payable(share: Column) -> Column:
        return (vendor_amount - commission) * share + commission

    result = None
    for name, share in rates.net_share.items():
        branch = vendor == F.lit(name)
        result = F.when(branch, payable(F.lit(share))) if result is None else result.when(branch, payable(F.lit(share)))
    share = F.when(F.coalesce(listed, F.lit(False)), F.lit(rates.listed_share)).otherwise(F.lit(rates.unlisted_share))
    branch = vendor == F.lit(rates.listed_vendor)
    result = F.when(branch, payable(share)) if result is None else result.when(branch, payable(share))
    return result.otherwise(final_amt)


def confirmed_nights(status: Column, room_nights: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    confirmed = status.isin(*rates.confirmed_statuses) | status.endswith(rates.confirmed_suffix)
    return F.when(confirmed, room_nights).otherwise(F.lit(0))


def cancelled_nights(status: Column, room_nights: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    cancelled = status.contains(rates.cancelled_substring) | status.endswith(rates.cancelled_suffix)
    return F.when(cancelled, room_nights).otherwise(F.lit(0))


def is_domestic(country: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    return F.coalesce(F.lower(country) == F.lit(rates.domestic_country), F.lit(False))


def is_international(country: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    return country.isNotNull() & ~is_domestic(country, rates)


def gmv(confirmed: Column, country: Column, vendor_amount: Column, bookingcharges: Column,
        grand_total: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    booked = F.coalesce(confirmed > 0, F.lit(False))
    return (F.when(booked & is_domestic(country, rates), vendor_amount + bookingcharges)
            .when(booked & is_international(country, rates), grand_total - bookingcharges)
            .otherwise(F.lit(0.0)))


def margin(confirmed: Column, country: Column, is_akb: Column, vendor_amount: Column,
           final_net_amt: Column, supply: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    booked = F.coalesce(confirmed > 0, F.lit(False))
    own = F.coalesce(is_akb == 0, F.lit(False))
    return (F.when(booked & is_domestic(country, rates) & own, (vendor_amount - final_net_amt) / F.lit(rates.tax_divisor))
            .when(booked & is_international(country, rates), supply)
            .otherwise(F.lit(0.0)))
