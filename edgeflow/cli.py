"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from edgeflow.jobs import counts, layouts, loads, merges, models, paths, ranks
from edgeflow.operators.pagerank import NotConvergedError
from edgeflow.queries.catalog import write_query
from edgeflow.session import build_session
from edgeflow.streaming import counts as count_streams
from edgeflow.streaming import follow_log, graph

JOBS: dict[str, Callable[..., dict]] = {
    "count-followers-zero-filled": counts.count_followers_zero_filled,
    "count-followers-sorted": counts.count_followers_sorted,
    "export-follower-counts": counts.export_follower_counts,
    "count-words": counts.count_words,
    "count-paths": paths.count_paths,
    "export-paths": paths.export_paths,
    "export-path-closure": paths.export_path_closure,
    "export-triangles": paths.export_triangles,
    "count-triangles": paths.count_triangles,
    "count-paths-and-triangles": paths.count_paths_and_triangles,
    "export-chain-graph": ranks.export_chain_graph,
    "rank-chains": ranks.rank_chains,
    "rank-graph-file": ranks.rank_graph_file,
    "rank-crawl": ranks.rank_crawl,
    "rank-crawl-until-settled": ranks.rank_crawl_until_settled,
    "rank-accounts": ranks.rank_accounts,
    "refresh-ranks": ranks.refresh_ranks,
    "load-edge-files": loads.load_edge_files,
    "load-graph-files": loads.load_graph_files,
    "deduplicate-edges": loads.deduplicate_edges,
    "list-cycles": loads.list_cycles,
    "export-dense-graph": layouts.export_dense_graph,
    "shard-graph": layouts.shard_graph,
    "merge-edge-table": merges.merge_edge_table,
    "update-daily-followers": merges.update_daily_followers,
    "update-follow-history": merges.update_follow_history,
    "predict-follows": models.predict_follows,
    "score-spam": models.score_spam,
    "rescore-spam": models.rescore_spam,
    "cluster-roles": models.cluster_roles,
    "embed-accounts": models.embed_accounts,
    "recommend-by-taste": models.recommend_by_taste,
    "find-communities": models.find_communities,
    "query": write_query,
}

STREAMS = {
    "stream-follower-counts": count_streams.FollowerCountStream,
    "stream-word-counts": count_streams.WordCountStream,
    "stream-path-count": graph.PathCountStream,
    "stream-cycle-counts": graph.CycleCountStream,
    "stream-edge-state": follow_log.EdgeStateStream,
    "stream-trending": follow_log.TrendingStream,
    "stream-follow-bursts": follow_log.FollowBurstStream,
    "stream-follow-backs": follow_log.FollowBackStream,
    "stream-cycle-alerts": follow_log.CycleAlertStream,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Required job parameters become positional arguments; the others become options."""
    parser = argparse.ArgumentParser(
        prog="edgeflow", description="Analytics for large follower and page graphs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, type_hints[parameter.name])
        if name in STREAMS:
            subparser.add_argument(
                "--every",
                help='keep running and look for new files this often, such as "1 minute"',
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report as a line of JSON."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("edgeflow").setLevel(logging.INFO)
    spark = build_session(f"edgeflow {name}")
    try:
        if name in STREAMS:
            trigger_interval = args.pop("every")
            report = STREAMS[name](spark, **args).run(trigger_interval)
        else:
            report = JOBS[name](spark, **args)
    except (FileExistsError, ValueError, NotConvergedError) as error:
        print(f"edgeflow {name}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report))
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: type
) -> None:
    arg_type = next(iter(typing.get_args(annotation)), annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )
