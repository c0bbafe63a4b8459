"""Run one job from the command line: ``python -m recaudo JOB --data DIR [--out DIR]``.

Most jobs read ``DIR/<table>.parquet``; ``sms_campaign_file`` and ``payment_folder`` read the
delivered file or folder that ``--data`` names. With ``--out`` the result is written below it
as ';'-separated header files, in its export order if it has one; otherwise its row count is
printed. Options such as ``--stages`` choose what a campaign selects.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime

from . import jobs, publish
from .session import build_session, clear_work
from .spec import CHANNELS, DISCOUNT_MODES, PHONE_CLASSES, CampaignSpec


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__}


def _names(text: str) -> tuple[str, ...]:
    return tuple(x.strip() for x in text.split(","))


def parser() -> argparse.ArgumentParser:
    out = argparse.ArgumentParser(prog="recaudo", description=__doc__.split("\n", 1)[0])
    out.add_argument("job", choices=sorted(available()))
    out.add_argument("--data", required=True, help="folder of <table>.parquet, or the delivered file or folder")
    out.add_argument("--out", help="folder below which the result is written")
    out.add_argument("--checkpoint-dir", help="shared folder, when the cluster sets none")
    campaign = out.add_argument_group("campaign")
    campaign.add_argument("--stages", type=_names, help="comma list, e.g. 30,60,castigo")
    campaign.add_argument("--sources", type=_names, help="comma list, e.g. BSCS,RR")
    campaign.add_argument("--lo", type=int, help="lowest balance")
    campaign.add_argument("--hi", type=int, help="highest balance")
    campaign.add_argument("--discount-mode", choices=[m for m in DISCOUNT_MODES if m])
    campaign.add_argument("--due-date", type=date.fromisoformat)
    campaign.add_argument("--as-of", type=datetime.fromisoformat, help="send time, e.g. 2026-01-31T08:05")
    campaign.add_argument("--channel", choices=CHANNELS)
    campaign.add_argument("--phone-class", choices=[c for c in PHONE_CLASSES if c])
    campaign.add_argument("--plan")
    campaign.add_argument("--parts", type=int, help="number of output files")
    return out


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    options = {k: v for k, v in vars(args).items() if v is not None and k in CampaignSpec.__dataclass_fields__}
    spec, job = CampaignSpec(**options).validated(), available()[args.job]
    wanted = inspect.signature(job).parameters
    if set(options) - {"parts", "as_of"} and "spec" not in wanted:
        raise SystemExit(f"{args.job} takes no campaign options")
    spark = build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    chosen = {"spec": spec} if "spec" in wanted else {}
    if "root" in wanted:
        if not args.out:
            raise SystemExit(f"{args.job} needs --out")
        print(job(spark, args.data, args.out, **chosen).count())
    else:
        rows = job(spark, args.data, **chosen)
        if not args.out:
            print(rows.count())
        elif args.job == "sms_campaign":
            print(publish.publish_sms(rows, args.out, spec))
        elif args.job == "email_campaign":
            print(publish.publish_email(rows, args.out, spec))
        elif "pos" in rows.columns:
            print(publish.publish_ordered(rows, args.out, f"{args.job}_", spec.as_of, spec.parts))
        else:
            print(publish.publish_stamped(rows, args.out, f"{args.job}_", spec.as_of, spec.parts))
    clear_work(spark)


if __name__ == "__main__":
    main()
