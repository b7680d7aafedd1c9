"""Secret scanning and PII masking."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

from tillworks.functions.pseudonyms import hmac_sha256
from tillworks.functions.text import is_email


@dataclass(frozen=True)
class Pattern:
    """A labelled regular expression. ``clue`` is a substring of every match, used as a cheap prefilter."""

    label: str
    regex: str
    clue: str = ""

    def occurs_in(self, text: Column) -> Column:
        return text.contains(self.clue) & text.rlike(self.regex)


# Patterns for credentials and live cloud resource IDs. The lookarounds are ASCII word boundaries;
# Java's \b would also treat non-ASCII letters as word characters.
SENSITIVE_PATTERNS = (
    Pattern(
        "subscription_id", r"/subscriptions/[0-9a-fA-F-]{20,}", clue="/subscriptions/"
    ),
    Pattern("access_token", r"(?<!\w)dapi[a-zA-Z0-9]{20,}(?!\w)", clue="dapi"),
    Pattern("storage_signature", r"""(?i)[?&]sig=[^\s'"]+""", clue="="),
    Pattern("client_secret", r"(?i)AZURE_CLIENT_SECRET\s*=\s*[^<\s]", clue="="),
    Pattern("token_assignment", r'(?i)token\s*=\s*"[0-9a-f]{16,}', clue="="),
)


def scan_text(
    df: DataFrame,
    source_table: str,
    id_column: str,
    text_column: str,
    patterns: Sequence[Pattern] = SENSITIVE_PATTERNS,
) -> DataFrame:
    """Scan a text column and return one finding per row and matching pattern. The matched text is never returned."""
    labels = array(
        *(
            when(pattern.occurs_in(col(text_column)), pattern.label)
            for pattern in patterns
        )
    )
    return df.select(
        lit(source_table).alias("source_table"),
        col(id_column).alias("row_id"),
        explode(labels).alias("label"),
    ).filter(col("label").isNotNull())


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Mask the customer dimension: reduce the name to an initial, pseudonymize the email with HMAC and drop the city."""
    name, email = trim("full_name"), col("email")
    return customers.withColumn("email", when(is_email(email), email)).select(
        "customer_id",
        when(name != "", concat(left(name, lit(1)), lit("***"))).alias("masked_name"),
        substring_index(email, "@", -1).alias("email_domain"),
        hmac_sha256(customers.sparkSession, lower(email), secret).alias("email_token"),
        "state",
        "region",
    )
