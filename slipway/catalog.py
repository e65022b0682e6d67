"""The club's product catalog, order form labels and reporting year cutoff."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_add, when, year

from slipway.functions.text import ends_with_any


class FormLabel:
    """Order form field labels, exactly as the shop stores them."""

    RENEWAL = "Confirm Membership Type"
    PRIMARY_NAME = "Primary Member Name"
    PRIMARY_NAMES = (PRIMARY_NAME, "Primary Membership Name")
    PRIMARY_EMAIL = "Primary Email"
    PRIMARY_ADDRESS = "Primary Address"
    HOME_PHONE = "Home Phone"
    CELL_PHONE = "Cell Phone"
    SECONDARY_NAME = "Secondary Member Name"
    SECONDARY_EMAIL = "Secondary Member Email"
    EMERGENCY_NAME = "Emergency Contact Name"
    EMERGENCY_PHONE = "Emergency Contact Phone"
    CHILDREN = tuple(f"Child Family Member #{number}" for number in range(1, 6))

    NAME = "Name"
    EMAIL = "Email"
    PHONE = "Phone"
    ADDRESS = "Address"
    LOCATION = "Location"
    BOAT_TYPE = "Type of Boat"
    BOAT_COLOR = "Boat Color"
    BOAT_PERMIT = "Town Boat Permit #"
    BOAT_FEATURES = "Identifying features of the boat"


@dataclass(frozen=True)
class Catalog:
    """Product names and business rules used by the reports.

    Attributes:
        plans: Membership types. A product is a plan if its name ends in "<type> Membership",
            which allows for a year prefix.
        moorings: Exact names of the mooring products. Row G is excluded from the reports.
        mooring_service: Exact name of the mooring add-on service.
        photo_label: Label of the form question about publishing children's photos.
        photo_consent: The only answer to that question that counts as consent.
        closing_days: Number of days at the end of December excluded from the yearly shop reports.
        shared_contacts: Email addresses (lowercase) and phone numbers (digits only) that staff
            enter on behalf of others, such as the front desk's.
        calling_code: The club's country calling code, which is optional in phone numbers.
    """

    plans: tuple[str, ...] = ("Family", "Partner", "Individual", "Emeritus", "Junior")
    moorings: tuple[str, ...] = (
        "Shoreline",
        "Water-Row A",
        "Water-Row B",
        "Water-Row C",
        "Water-Row D",
        "Water-Row E",
        "Water-Row F",
        "Water-Row H",
        "Water-Row I",
    )
    mooring_service: str = "Mooring Services"
    photo_label: str = "Club Photography"
    photo_consent: str = "The club may publish my child's photo."
    closing_days: int = 2
    shared_contacts: tuple[str, ...] = ("frontdesk@boatclub.example",)
    calling_code: str = "1"

    def is_plan(self, product: Column) -> Column:
        """Return whether the product is a membership plan."""
        return ends_with_any(product, [f"{plan} Membership" for plan in self.plans])

    def plan_of(self, product: Column) -> Column:
        """Return the product's membership type, or null if it is not a plan."""
        return coalesce(
            *(when(product.endswith(f"{plan} Membership"), plan) for plan in self.plans)
        )

    def is_mooring(self, product: Column) -> Column:
        """Return whether the product name exactly matches a mooring."""
        return product.isin(*self.moorings)

    def is_reported(self, product: Column) -> Column:
        """Return whether the product qualifies an order for the orders report, matching by suffix."""
        return self.is_plan(product) | ends_with_any(product, self.moorings)

    def report_year(self, modified_on: Column) -> Column:
        """Return a document's shop reporting year, or null if it was modified during the closing days."""
        modified_date = modified_on.cast("date")
        return when(
            year(date_add(modified_date, self.closing_days)) == year(modified_date),
            year(modified_date),
        )


DEFAULT_CATALOG = Catalog()
