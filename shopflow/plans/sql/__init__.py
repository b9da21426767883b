"""DuckDB SQL stating the expected result of each job, one file per job.

Each file is a single ``SELECT`` over the raw feeds registered as views under
their file names (``customers``, ``products``, ``shop_orders``,
``order_items``, ``taxi_trips``, ``airport_temps``), written independently of
the Spark code, with the run time fixed at 2025-01-01 00:00:00 UTC. Money
ratios are rounded half away from zero with integer arithmetic on cents,
because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
