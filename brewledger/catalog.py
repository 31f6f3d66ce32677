"""Job registry and the reference SQL that defines each job's expected output."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from brewledger import plans, streaming
from brewledger.plans import (
    analyses,
    cohorts,
    customers,
    demand,
    economics,
    entities,
    export,
    gates,
    headlines,
    loading,
    marketing,
    marts,
    predictions,
    refresh,
    revenue,
    timeseries,
)
from brewledger.streaming import marketing as marketing_streams
from brewledger.streaming import shop as shop_streams
from brewledger.streaming import subscriptions as subscription_streams

JOB_CATEGORIES = {
    "Whole runs": (refresh, analyses, headlines, export),
    "Sources": (loading,),
    "Entities": (entities,),
    "Marts": (marts, gates),
    "Time series": (timeseries,),
    "Revenue": (revenue,),
    "Demand": (demand,),
    "Cohorts": (cohorts,),
    "Customers": (customers,),
    "Marketing": (marketing,),
    "Economics": (economics,),
    "Predictions": (predictions,),
    "Streams": (subscription_streams, shop_streams, marketing_streams),
}
USES_DIRECTIVE = "-- uses:"


def get_jobs(category: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name, optionally filtered to one category.

    A job is a public function that takes `spark` and `data_dir` as its first parameters and returns a DataFrame.
    """
    modules = (
        JOB_CATEGORIES[category]
        if category
        else [module for group in JOB_CATEGORIES.values() for module in group]
    )
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the reference DuckDB queries over the raw tables, keyed by output name. Tests compare the jobs against them.

    Each query lives in the `sql` directory next to the jobs and declares its dependencies on a `-- uses:` line.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in (plans, streaming)
        for file in (files(package) / "sql").iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        lines = (
            line.removeprefix(USES_DIRECTIVE)
            for line in sql_by_name[name].splitlines()
            if line.startswith(USES_DIRECTIVE)
        )
        dependencies = (
            cte
            for line in lines
            for dependency in line.split()
            for cte in resolve_dependencies(dependency)
        )
        return [*dict.fromkeys(dependencies), name]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(sql_by_name)}


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not func.__name__.startswith("_")
    )
