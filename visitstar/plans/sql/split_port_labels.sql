SELECT code, place, state_cd, status FROM port_labels
