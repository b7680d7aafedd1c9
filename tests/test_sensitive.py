"""Tests for PII masking. All personal data and secrets are synthetic."""

import pytest

from tests.records import make_customer, collect_sorted_rows, write_exports
from tillworks.queries.audits import MASKING_SECRET_SETTING, masked_customers


@pytest.fixture
def exports(tmp_path) -> str:
    customers = [
        make_customer("c1", email="ida@post.test"),
        make_customer("c2", email=" IDA@Post.test", first_name="", last_name="🌿leaf"),
        make_customer("c3", email="bo@post.test", first_name=None, last_name=None),
        make_customer("c4", email="a@b@post.test", first_name="", last_name=""),
    ]
    return write_exports(tmp_path, customers=customers)


def test_only_initials_domains_and_pseudonyms_are_stored(spark, exports, warehouse):
    masked_customers(spark, exports, warehouse, secret="one")
    masked_df = warehouse.read("masked_customers")
    assert collect_sorted_rows(masked_df.drop("email_token")) == [
        ("c1", "I***", "post.test", None, "North"),
        ("c2", "🌿***", "post.test", None, "North"),
        ("c3", None, "post.test", None, "North"),
        ("c4", None, None, None, "North"),
    ]
    tokens = dict(collect_sorted_rows(masked_df, "customer_id", "email_token"))
    assert tokens["c1"] == tokens["c2"] != tokens["c3"] and tokens["c4"] is None


def test_pseudonyms_are_deterministic_per_secret(spark, exports, settings):
    settings({MASKING_SECRET_SETTING: "one"})
    from_config, from_same_secret, from_other_secret = (
        collect_sorted_rows(masked_customers(spark, exports, secret=s))
        for s in (None, "one", "two")
    )
    assert from_config == from_same_secret != from_other_secret


def test_publishing_without_secret_raises_error(spark, exports, warehouse):
    with pytest.raises(ValueError, match="secret"):
        masked_customers(spark, exports, warehouse)
