"""Operations for preparing text corpora that train language models.

Each module holds one operation with its own interface; :mod:`.queries`
applies them to the tables ``documents``, ``pages``, ``labels``,
``benchmark`` and ``embeddings`` of a folder.  Functions that run in tasks
travel with the job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
