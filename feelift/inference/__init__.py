"""Statistical inference on devices, the experiment's unit of randomization."""
