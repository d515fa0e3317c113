${payer_metrics}
