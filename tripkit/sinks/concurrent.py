"""Run independent Spark actions at the same time.

Spark accepts jobs from several driver threads; independent writes of a job then
share the cluster instead of queueing, which matters when some are small.
"""

from concurrent.futures import ThreadPoolExecutor


def run_all(actions, max_workers=4):
    """Run zero-argument callables concurrently; return their results in order.

    The first failure is raised after every action has finished.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
