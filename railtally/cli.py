"""Command-line interface: `python -m railtally <job> <input folder> [options]`."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields

from railtally.catalog import JOBS
from railtally.session import build_session
from railtally.sources.csv_tables import QUARANTINE_DIR_CONF
from railtally.streaming.arrivals import LandingConfig

# Maps each job parameter to its command-line options.
OPTIONS = {
    "output_dir": {
        "--output-dir": {"required": True, "help": "the folder to write to"}
    },
    "period": {"--period": {"help": "work on this month only, as yyyy-MM"}},
    "from_summaries": {
        "--from-summaries": {
            "action": "store_true",
            "help": "start from an earlier run's output",
        }
    },
    "with_texts": {
        "--with-texts": {
            "action": "store_true",
            "help": "also write charts, briefs, narratives and pages",
        }
    },
    "file_ids": {
        "--file-ids": {
            "type": int,
            "nargs": "+",
            "help": "choose among these files only",
        }
    },
    "load_id": {
        "--load-id": {
            "required": True,
            "help": "the name under which this load counts once",
        }
    },
    "periods_per_step": {
        "--periods-per-step": {
            "type": int,
            "help": "how many periods to finish at a time",
        }
    },
    "max_steps": {"--max-steps": {"type": int, "help": "end after this many steps"}},
    "narratives_dir": {
        "--narratives-dir": {
            "help": "where supplied_narratives.json lies, if not in the input folder"
        }
    },
    "settings_dir": {
        "--settings-dir": {
            "help": "where the settings tables lie, if not in the input folder"
        }
    },
    "responses_dir": {
        "--responses-dir": {
            "help": "where the saved responses lie, if not in the input folder"
        }
    },
    "arrivals": {
        "--landing-dir": {
            "dest": "folder",
            "help": "where new files land, if not in the input folder",
        },
        "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
        "--interval": {
            "help": "keep running, and look for files this often, such as '5 minutes'"
        },
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="railtally", description="Light-rail ridership analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in inspect.signature(job).parameters:
            for flag, kwargs in OPTIONS.get(parameter, {}).items():
                subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--quarantine-dir",
            help="list damaged CSV records here and go on without them",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit names none"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single job. Without --save, print the first rows of the result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save", None)
    master = options.pop("master", None)
    landing_options = {
        field.name: options.pop(field.name)
        for field in fields(LandingConfig)
        if field.name in options
    }
    if landing_options:
        options["arrivals"] = LandingConfig(**landing_options)
    spark = build_session(master)
    if "quarantine_dir" in options:
        spark.conf.set(QUARANTINE_DIR_CONF, options.pop("quarantine_dir"))
    try:
        result_df = job(spark, **options)
    except (FileNotFoundError, ValueError) as error:
        print(f"railtally: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)
    return 0
