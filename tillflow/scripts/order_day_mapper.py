"""Row program: ``row_id<TAB>order_id<TAB>order_date`` in, ``row_id<TAB>order_id<TAB>order_day`` out.

order_date is ``MM/dd/yyyy`` or ``yyyy-MM-dd``; order_day is ``yyyy-MM-dd``,
or ``\\N`` (NULL) when the date is in neither layout.
"""

import datetime as dt
import sys


def iso_day(text: str) -> str:
    for layout in ("%m/%d/%Y", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, layout).strftime("%Y-%m-%d")
        except ValueError:
            pass
    return "\\N"


def main() -> None:
    for raw in sys.stdin:
        row_id, order_id, order_date = raw.rstrip("\n").split("\t")
        sys.stdout.write(f"{row_id}\t{order_id}\t{iso_day(order_date)}\n")


if __name__ == "__main__":
    main()
