SELECT fecha_corte, id_cliente, antig, edad, totalpasta, renta_final, gastos_tot, fase, sio_vinculacion,
  num_prod_inversion, tiene_inversion, segmento_edad, nivel_categoria, siguiente_categoria,
  umbral_siguiente_categoria, gap_a_siguiente_categoria FROM enriched
