"""Model and column descriptions published for analysts."""

_SOURCE_FIELDS = {
    "transaction_id": "The source's id of the transaction, exactly as delivered.",
    "customer_id": "The source's customer number, which may be missing or somebody else's.",
    "transaction_date": "The day of the sale as the source wrote it, in any of several layouts.",
    "product_id": "The source's product code.",
    "product_name": "The product's name as delivered.",
    "quantity": "The units sold, as delivered.",
    "price": "The unit price as text, in digits or English words.",
    "tax": "The tax on the whole transaction as text, in digits or English words.",
    "customer_first_name": "The buyer's first name as delivered.",
    "customer_last_name": "The buyer's last name as delivered.",
    "customer_email": "The buyer's email address as delivered.",
    "customer_phone": "The buyer's phone number as delivered.",
    "customer_country": "The buyer's country as delivered.",
    "customer_city": "The buyer's city as delivered.",
    "load_timestamp": "When the row was last delivered, in UTC.",
}

_AUDIT_FIELDS = {
    "load_timestamp": "When the build that last wrote the row began, in UTC."
}

_FACT_FIELDS = {
    "transaction_id": "A hash of the buyer's details, the product and the day. Like sales of one day share it.",
    "customer_id": "The buyer's key in customer_dim.",
    "product_id": "The product's key in product_dim.",
    "customer_location_id": "The key of the buyer's city and country in location_dim.",
    "transaction_date": "The day of the sale; null if it couldn't be read.",
    "quantity": "The units sold, rounded to a whole number; null if missing or out of range.",
    "price": "The unit price, negative for a refund; null if it couldn't be read.",
    "tax": "The tax on the whole transaction; null if it couldn't be read.",
    **_AUDIT_FIELDS,
}

_CUSTOMER_FIELDS = {
    "first_name": "The buyer's first name, trimmed; null if blank.",
    "last_name": "The buyer's last name, trimmed; null if blank.",
    "email": "The buyer's email address, trimmed; null if blank.",
    "phone": "The buyer's phone number, trimmed; null if blank.",
}

_LOCATION_FIELDS = {
    "city": "The buyer's city, trimmed; null if blank.",
    "country": "The buyer's country, trimmed; null if blank.",
}

_PRODUCT_NAME_DESCRIPTION = "The product's name, trimmed; null if blank."
_REVENUE_DESCRIPTION = "The sum of quantity times price, without tax and rounded to cents; null if no sale has both."

# Maps each model to its description and field descriptions. Columns used only by incremental builds are omitted.
DESCRIPTIONS = {
    "customer_transactions": (
        "The landing table as it is: each source transaction as last delivered.",
        _SOURCE_FIELDS,
    ),
    "missing_quantity": (
        "Copies of the transactions that landed without a quantity, for follow-up.",
        _SOURCE_FIELDS,
    ),
    "transaction": (
        "The landed transactions, cleaned, typed and given surrogate keys.",
        {
            **_FACT_FIELDS,
            "product_name": _PRODUCT_NAME_DESCRIPTION,
            **{
                f"customer_{name}": text
                for name, text in (_CUSTOMER_FIELDS | _LOCATION_FIELDS).items()
            },
        },
    ),
    "transaction_fct": (
        "The facts of the star schema: each sale with its keys and amounts.",
        _FACT_FIELDS,
    ),
    "customer_dim": (
        "The buyers. Any change of name, email or phone makes another member.",
        {
            "id": "A hash of the first name, last name, email and phone.",
            **_CUSTOMER_FIELDS,
            **_AUDIT_FIELDS,
        },
    ),
    "location_dim": (
        "The places where buyers live, the unknown one included.",
        {
            "id": "A hash of the city and the country.",
            **_LOCATION_FIELDS,
            **_AUDIT_FIELDS,
        },
    ),
    "product_dim": (
        "The products, by name.",
        {
            "id": "A hash of the name.",
            "name": _PRODUCT_NAME_DESCRIPTION,
            **_AUDIT_FIELDS,
        },
    ),
    "date_dim": (
        "The calendar: every day from 2020 through 2050, and a row of nulls for the unknown date.",
        {
            "date": "The day.",
            "day_of_month": "Its number in the month, from 1.",
            "month_of_year": "Its month, from 1 for January.",
            "year_number": "Its year.",
            "day_of_week": "The full English name of its weekday.",
            "week_of_year": "Its week, where week 1 is January 1 to 7.",
            "quarter_of_year": "Its quarter, from 1 to 4.",
        },
    ),
    "agg_sales_monthly": (
        "Revenue by calendar month. Sales without a day in the calendar are left out.",
        {
            "year": "The calendar year.",
            "month": "The month, from 1 for January.",
            "quarter": "The month's quarter, from 1 to 4.",
            "monthly_revenue": _REVENUE_DESCRIPTION,
        },
    ),
    "agg_sales_customer": (
        "Revenue by customer, over all dates.",
        {"customer_id": _FACT_FIELDS["customer_id"], "revenue": _REVENUE_DESCRIPTION},
    ),
    "agg_sales_country": (
        "Revenue by the buyer's country, over all dates.",
        {
            "country": _LOCATION_FIELDS["country"],
            "monthly_revenue": f"{_REVENUE_DESCRIPTION} Despite its name, it isn't monthly.",
        },
    ),
}


def documentation(model_name: str) -> dict:
    """Return the documentation published with each version of a model."""
    description, fields = DESCRIPTIONS[model_name]
    return {"description": description, "fields": fields}
