"""Retail analytics on Apache Spark using a medallion architecture: from raw JSON feeds to validated facts and KPIs."""
