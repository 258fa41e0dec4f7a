"""Case/control phenotypes from OMOP health records, on Spark."""

from casemill.operators.store import SourceStore, Store
from casemill.operators.study import Study
from casemill.sources.omop import Source

__all__ = ["Source", "SourceStore", "Store", "Study"]
__version__ = "0.1.0"
