"""Run one job over a stored snapshot and write its result.

    python -m tavola JOB SNAPSHOT_DIR OUTPUT_DIR [--format parquet|json|csv]

Writes the job's DataFrame to a new folder OUTPUT_DIR (the run fails if it exists).
"""

from __future__ import annotations

import argparse
import inspect

from tavola import jobs
from tavola.session import builder


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main() -> None:
    p = argparse.ArgumentParser(prog="tavola")
    p.add_argument("job", choices=job_names())
    p.add_argument("snapshot")
    p.add_argument("output")
    p.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    args = p.parse_args()
    spark = builder(f"tavola-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.snapshot)
    df.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
