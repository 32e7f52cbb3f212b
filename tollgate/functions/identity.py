"""Who is querying: a session variable holding the current principal.

SQL views read ``session.tollgate_principal``; Spark resolves the variable
when a query over the view is analyzed, so one view definition answers each
caller with that caller's rows. DataFrame functions take the user as an
argument instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PRINCIPAL_VARIABLE = "tollgate_principal"


_DECLARED_FLAG = "spark.tollgate.principalDeclared"


def declare_principal(spark: SparkSession) -> None:
    """Declare the principal variable once per session, defaulting to current_user()."""
    if spark.conf.get(_DECLARED_FLAG, "false") == "true":
        return
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {PRINCIPAL_VARIABLE} STRING DEFAULT current_user()"
    )
    spark.conf.set(_DECLARED_FLAG, "true")


def set_principal(spark: SparkSession, user: str) -> None:
    """Act as ``user`` for the following queries over dynamic views."""
    declare_principal(spark)
    spark.sql(f"SET VAR session.{PRINCIPAL_VARIABLE} = :user", args={"user": user})


def current_principal(spark: SparkSession) -> str:
    declare_principal(spark)
    return spark.sql(f"SELECT session.{PRINCIPAL_VARIABLE}").first()[0]


def principal_sql() -> str:
    """SQL text that reads the current principal inside a view definition."""
    return f"session.{PRINCIPAL_VARIABLE}"


def principal_column() -> Column:
    return F.expr(principal_sql())


@contextmanager
def acting_as(spark: SparkSession, user: str) -> Iterator[None]:
    """Run queries of this thread with ``user`` as current_user(), which permanent views read.

    Spark's servers bind each login this way; a trusted job can do the same to
    see what another user sees.
    """
    caller = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    before = caller.get()
    caller.set(user)
    try:
        yield
    finally:
        caller.set(before)
