"""The six scheduled reports, their underlying metrics and the job that publishes them."""
