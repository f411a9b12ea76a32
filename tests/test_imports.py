"""Every module imports before a Spark session exists."""

import subprocess
import sys
from pathlib import Path

import shoplens


def test_modules_import_without_a_session():
    root = Path(shoplens.__file__).parent
    names = [".".join(("shoplens", *path.relative_to(root).with_suffix("").parts)) for path in root.rglob("*.py")
             if path.name not in ("__init__.py", "__main__.py")]
    subprocess.run([sys.executable, "-c", "import " + ", ".join(names)], cwd=root.parent, check=True)
