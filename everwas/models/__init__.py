"""Lightweight models of load volume and record churn, fitted and applied with Spark aggregations."""
