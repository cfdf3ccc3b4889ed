"""Small stdin/stdout programs that jobs stream rows through (script transformation).

They are ordinary user programs: tab-separated fields in, tab-separated
fields out, one record per line.
"""

import os


def script_path(name: str) -> str:
    """Absolute path of a bundled script (installed with the library on every node)."""
    return os.path.join(os.path.dirname(os.path.abspath(__file__)), name)
