"""Where rows come from and go to: the payment topic and stored tables."""
