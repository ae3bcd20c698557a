"""Export the dashboard reports as files for any web server or BI tool to consume."""

from shopmart.operators import reports
from shopmart.sources.files import Location
from shopmart.sources.json_reports import write_reports
from shopmart.sources.warehouse import Warehouse


def export_dashboard(
    warehouse: Warehouse,
    output: Location,
    num_days: int = reports.RECENT_DAYS,
    num_products: int = reports.TOP_N,
    num_customers: int = reports.TOP_N,
) -> list[str]:
    """Write the four reports from the stored marts as JSON, and return their names.

    Raises `MissingTableError` before writing anything if a mart has not been built.
    """
    revenue_daily, top_products, customer_ltv = warehouse.read_marts()
    summary = reports.compute_kpis(revenue_daily, top_products, customer_ltv)
    dashboard = {
        "summary": summary.drop("total_revenue_text"),
        "revenue": reports.recent_revenue(revenue_daily, num_days),
        "products": reports.select_top_products(top_products, num_products),
        "customers": reports.select_top_customers(customer_ltv, num_customers),
    }
    write_reports(dashboard, output)
    return list(dashboard)
