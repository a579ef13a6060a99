"""Run independent Spark jobs concurrently from one driver.

Models whose inputs are already materialised do not depend on each other, so
their writes are submitted from a small thread pool; Spark schedules the
jobs side by side and small jobs no longer leave cores idle. Results come
back in submission order; the first failure is raised.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

# Jobs submitted at once; a warehouse build has at most nine independent models.
DEFAULT_WORKERS = 4


def run_all(tasks: dict, workers: int = DEFAULT_WORKERS) -> dict:
    """Run ``{name: zero-argument callable}`` concurrently; return ``{name: result}``."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
