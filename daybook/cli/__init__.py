"""Command-line interface. Each command is one Spark application that any scheduler can launch."""

import argparse
import logging
from collections.abc import Sequence

import daybook
from daybook.cli import loads, merges, quality, reloads, reports, streams
from daybook.cli.commands import CommandRegistry
from daybook.settings import get_session

log = logging.getLogger("daybook")
