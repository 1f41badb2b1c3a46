"""DataFrame-to-DataFrame building blocks; no operator collects data to the driver."""
