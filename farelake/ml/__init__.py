"""Models trained on trip data. Predictive models are evaluated on the latest stored month."""
