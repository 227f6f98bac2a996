"""Business pipelines, one package per domain.

In each package, ``tables`` declares the stored tables, ``jobs`` loads and publishes them, and the other modules hold
DataFrame transformations. ``queries`` runs each job or report directly against an input directory, and
``expected_sql`` provides independent reference queries in DuckDB SQL for the tests.
"""
