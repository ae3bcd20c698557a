"""Pipeline profiles for running the warehouse with full or minimal data cleansing."""

from dataclasses import dataclass


@dataclass(frozen=True)
class DigestStyle:
    """Display limits and currency formatting for the end-of-run digest."""

    days: int
    name_width: int
    currency: str
    shows_quantity: bool
    leaders: int = 5


@dataclass(frozen=True)
class Profile:
    """The business rules that differ between runs.

    `tidies` controls whether staging trims strings and fills in defaults for missing values.
    """

    name: str
    tidies: bool
    revenue_statuses: tuple[str, ...]
    top_products: int
    digest: DigestStyle


CLEAN = Profile(
    "clean",
    tidies=True,
    revenue_statuses=("COMPLETED", "DELIVERED", "SHIPPED", "PAID"),
    top_products=50,
    digest=DigestStyle(days=5, name_width=24, currency="", shows_quantity=True),
)

MINIMAL = Profile(
    "minimal",
    tidies=False,
    revenue_statuses=("COMPLETED", "DELIVERED", "SHIPPED"),
    top_products=20,
    digest=DigestStyle(days=3, name_width=29, currency="$", shows_quantity=False),
)

PROFILES = {profile.name: profile for profile in (CLEAN, MINIMAL)}
