"""Graph analytics on the shipment network at the location or region level."""
