"""DataFrame operators: messages, window metrics, devices, registry, reports, logs, medians, models."""
