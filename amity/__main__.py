"""Command line: ``python -m amity <job> --data DIR --out DIR [name=value ...]``.

``<job>`` is an ``export_*`` job without its prefix (for example
``mutual_friends`` or ``top_rated_businesses``); extra ``name=value`` pairs
are passed as integer, float or text parameters.
"""

from __future__ import annotations

import argparse

from amity.plans import exports
from amity.session import build_session


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one export job."""
    parser = argparse.ArgumentParser(prog="amity")
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder of input tables (or score files)")
    parser.add_argument("--out", required=True)
    parser.add_argument("params", nargs="*", help="name=value parameters")
    args = parser.parse_intermixed_args(argv)
    job = getattr(exports, f"export_{args.job}")
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session()
    job(spark, args.data, out=args.out, **{k: _value(v) for k, v in params.items()})


if __name__ == "__main__":
    main()
