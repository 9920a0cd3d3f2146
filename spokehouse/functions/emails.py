"""Email address helpers. The domain is everything after the first '@', without normalisation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, instr, lit, substr, translate, trim, when

from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.functions.udfs import register_sql_function

# SQL name of the domain function, and the label it returns for a missing address.
DOMAIN_FUNCTION = "get_email_domain"
INVALID_EMAIL = "not valid email"


def has_domain(email: ColumnOrName) -> Column:
    """Return true if the address contains '@'."""
    return as_column(email).contains("@")


def is_missing(email: ColumnOrName) -> Column:
    """Return true if the address is null or empty."""
    return coalesce(email, lit("")) == ""


def domain_or_null(email: ColumnOrName) -> Column:
    """Return the domain, or null if the address has no '@'."""
    return when(has_domain(email), substr(email, instr(email, "@") + 1))


def domain_or_label(email: ColumnOrName) -> Column:
    """Like ``domain_or_null``, but return ``INVALID_EMAIL`` for a null or empty address."""
    return when(is_missing(email), INVALID_EMAIL).otherwise(domain_or_null(email))


def normalise_email(email: ColumnOrName) -> Column:
    """Trim and ASCII-lowercase the address. Return null if the local part or domain is missing."""
    address = translate(trim(email), ascii_uppercase, ascii_lowercase)
    return when(trim(email).rlike(r"(?s)\A[^@]+@."), address)


def register_domain_function(
    spark: SparkSession, *, lenient: bool, name: str = DOMAIN_FUNCTION
) -> None:
    """Register a SQL function that extracts the domain. It runs in the JVM, without Python.

    The function raises an error for a value without '@'. If ``lenient`` is set, null and
    empty strings return ``INVALID_EMAIL`` instead.
    """
    missing_clause = (
        f"WHEN coalesce(email, '') = '' THEN '{INVALID_EMAIL}'" if lenient else ""
    )
    body = f"""
        CASE WHEN contains(email, '@') THEN substr(email, instr(email, '@') + 1)
             {missing_clause}
             ELSE raise_error('{name}: the email has no at sign')
        END"""
    register_sql_function(spark, name, {"email": "string"}, "string", body)
