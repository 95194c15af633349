"""Runs one atlas job from the command line.

    python -m mapsheets JOB TABLES_FOLDER [--out PATH] [--show N]
    spark-submit --py-files mapsheets.zip -m mapsheets sheet_grid hdfs:///atlas/tables

    python -m mapsheets custom_atlases TABLES_FOLDER --layer communes --id-column insee_com \
        --name-column nom_com --where "insee_reg = '12'" --layout a4_paysage_10k --theme Territoire
    python -m mapsheets export_folder_merge EXPORT_FOLDER --theme Territoire --id-length 5

The job reads ``<TABLES_FOLDER>/<table>.parquet``; its result is written as Parquet to
``--out`` (replacing what is there) or shown. Stored tables and checkpoints go below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mapsheets.plans import annotations, atlases, files, grids, national, steps, upsert
from mapsheets.streaming import incremental

MODULES = (grids, steps, annotations, atlases, files, national, upsert, incremental)


def find_job(name: str):
    """The job function called ``name`` (spark, tables_folder) -> DataFrame."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="mapsheets", description="Run one atlas job.")
    parser.add_argument("job", help="job name, e.g. sheet_grid or merge_manifest")
    parser.add_argument("tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    atlas = parser.add_argument_group("custom_atlases", "cut one atlas of your own instead of the examples")
    atlas.add_argument("--layer", help="table of areas, e.g. communes")
    atlas.add_argument("--id-column")
    atlas.add_argument("--name-column")
    atlas.add_argument("--where", help="SQL condition on the layer's rows")
    atlas.add_argument("--layout", default="a4_paysage_25k", help="layout_id in map_layouts")
    parser.add_argument("--theme", default="Territoire", help="end of the merged documents' names")
    parser.add_argument("--id-length", type=int, default=5, help="length of the ids that sheet file names start with")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {}
    if args.job == "custom_atlases" and args.layer:
        if not (args.id_column and args.name_column):
            parser.error("--layer needs --id-column and --name-column")
        options["atlases"] = (atlases.Atlas(args.layer, args.layer, args.id_column, args.name_column, args.where,
                                            args.layout, args.theme),)
    elif args.job == "export_folder_merge":
        options.update(theme=args.theme, id_length=args.id_length)
    spark = SparkSession.builder.appName(f"mapsheets {args.job}").getOrCreate()
    result = job(spark, args.tables, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
