"""DataFrame-to-DataFrame operators over severity panels.

They chain with ``DataFrame.transform`` and take a :class:`PanelSpec` for the
column roles, so no operator hard-codes the drought monitor.
"""
