"""Command line: ``python -m loanframe <job> ...`` (or through ``spark-submit``).

Jobs read delivered tables from a folder (``--tables``) or a path
(``--input``) and write to ``--output``. Without ``--master`` the cluster
manager decides where Spark runs.
"""

from __future__ import annotations

import argparse
import json

from loanframe.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loanframe", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = p.add_subparsers(dest="job", required=True)

    def add(name, help_, *args):
        s = sub.add_parser(name, help=help_)
        for a in args:
            s.add_argument(a, required=a in ("--input", "--output", "--tables"))
        return s

    add("clean", "raw loans -> clean closed loans", "--input", "--output", "--limit")
    add("encode", "raw loans -> all-numeric loans and dictionary", "--input", "--output")
    add("prepare", "raw loans -> model-ready rows with test flag", "--input", "--output")
    add("dedupe", "raw loans -> one row per loan and copy counts", "--input", "--output")
    add("validate", "raw loans -> quarantine and passing rows", "--input", "--output")
    add("validate-applications", "applications -> quarantine", "--input", "--output")
    add("train", "train, measure, save and record a candidate", "--tables", "--store",
        "--experiment", "--model")
    add("evaluate", "evaluate candidates, promote, clear tags", "--tables", "--store")
    add("promote", "register winners by logged metrics", "--tables", "--store")
    add("score", "score applications with a production model", "--tables", "--store", "--model",
        "--output")
    add("score-book", "score the loan book with a production model", "--tables", "--store",
        "--model", "--output")
    add("quality-gate", "fail when the latest model's roc is not above 0.8", "--tables",
        "--store", "--experiment")
    add("release", "train, gate, promote and score in one store", "--tables", "--store",
        "--experiment", "--run", "--output")
    add("replay", "the decision each application got on arrival", "--tables", "--store", "--model", "--output")
    add("reasons", "why applications are predicted bad", "--tables", "--store", "--model", "--output")
    add("impact", "verdicts that each candidate would reverse", "--tables", "--store", "--output")
    add("stream-clean", "clean loan files as they land", "--input", "--output",
        "--checkpoint", "--pattern")
    add("stream-score", "score applications as they land", "--tables", "--store", "--model",
        "--input", "--output", "--checkpoint", "--pattern")
    add("stream-hourly", "hourly applications per state from the feed", "--input",
        "--output", "--checkpoint", "--pattern")
    add("stream-current", "one current row per loan from numbered deliveries", "--input",
        "--output", "--checkpoint", "--pattern")
    add("stream-matched", "applications (input) with the loans that follow", "--input",
        "--loans", "--output", "--checkpoint")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    from loanframe.plans import applications, decisions, jobs
    from loanframe.streaming import book, jobs as streams

    job = args.job
    if job == "clean":
        jobs.clean_loans_job(spark, args.input, args.output, int(args.limit) if args.limit else None)
    elif job == "encode":
        jobs.encoded_loans_job(spark, args.input, args.output)
    elif job == "prepare":
        jobs.prepare_datasets_job(spark, args.input, args.output)
    elif job == "dedupe":
        jobs.dedupe_job(spark, args.input, args.output)
    elif job == "validate":
        jobs.validate_loans_job(spark, args.input, args.output)
    elif job == "validate-applications":
        jobs.validate_applications_job(spark, args.input, args.output)
    elif job == "train":
        row = jobs.training_job(spark, args.tables, args.experiment, args.model, args.store)
        print(json.dumps(row.collect()[0].asDict()))
    elif job == "evaluate":
        for r in jobs.evaluation_job(spark, args.tables, args.store).collect():
            print(json.dumps(r.asDict()))
    elif job == "promote":
        jobs.promotion_job(spark, args.tables, args.store)
    elif job == "score":
        applications.scoring_job(spark, args.tables, args.model, args.output, args.store)
    elif job == "score-book":
        applications.score_loan_book(spark, args.tables, args.model, args.output, args.store)
    elif job == "release":
        jobs.release_and_score(spark, args.tables, args.experiment, args.store, args.output, args.run)
    elif job == "quality-gate":
        print(json.dumps(jobs.quality_gate_job(spark, args.tables, args.experiment, args.store), default=str))
    elif job == "replay":
        decisions.replay_decisions(spark, args.tables, args.model, args.store).write.mode("overwrite").parquet(args.output)
    elif job == "reasons":
        decisions.rejection_reasons(spark, args.tables, args.model, args.store).write.mode("overwrite").parquet(args.output)
    elif job == "impact":
        decisions.promotion_impact(spark, args.tables, args.store).write.mode("overwrite").parquet(args.output)
    elif job == "stream-current":
        book.stream_current_loans(spark, args.input, args.output, args.checkpoint,
                                  pattern=args.pattern or "*.parquet", once=False).awaitTermination()
    elif job == "stream-matched":
        book.stream_matched_loans(spark, args.input, args.loans, args.output, args.checkpoint,
                                  once=False).awaitTermination()
    elif job == "stream-clean":
        streams.stream_clean_loans(spark, args.input, args.output, args.checkpoint,
                                   args.pattern or "*.parquet", once=False).awaitTermination()
    elif job == "stream-score":
        version, model = applications.production_model(spark, args.tables, args.model, args.store)
        streams.stream_score_applications(
            spark, args.input, args.output, args.checkpoint, model, version,
            applications.saved_codes(spark, args.tables, args.store), args.pattern or "*.parquet",
            once=False).awaitTermination()
    elif job == "stream-hourly":
        streams.stream_hourly_applications(spark, args.input, args.output, args.checkpoint,
                                           args.pattern or "*.parquet",
                                           once=False).awaitTermination()


if __name__ == "__main__":
    main()
