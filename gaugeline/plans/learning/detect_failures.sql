SELECT sequence_id, step, wear_rules, standard_rules, strict_rules FROM {{rig_faults}}
