"""SHA-256 digests of common full licence texts in the canonical form of :mod:`rawloom.llm.licenses`, with usual titles and wordings."""

from __future__ import annotations

FULL_TEXTS = {
    "0BSD": [
        "25a274d52b3014d9bd64e0f3362fd279ac1655f163d5c518f6b9f6c43354802c",
        "33ccc2d840a9938a4483b8a877fbf1d4b1489afb1342a3251de9049ef1610849",
        "35c04e36cbd561c5b426fab4e84812826ba04258dc2859f780241153dea18a30",
        "53695ed162cb0132fe0563719addeac105c8cad72350fae9183e2c74a7c0dbbe",
        "5e19b64a719ef9785b8a1f6a2f174eb20769fa2d1721c9a7c5094bfa077cbe37",
        "9c842909bcc85365ba7f0d106fccdc3af51784431076174588a9832837ebf153",
    ],
    "Apache-2.0": [
        "237c66fb072fea7bd1521da952b386b67e3115180cd5a08a3159b1e59e6eafca",
        "6fb8411669deea22294b6190fad00b8e39899d0b7b6c5cf97a3b15b47e129c38",
        "75acde0fb516a7ba4597dfc23680cf78281f7fae7f3b74a78e06ef83c1c375c6",
        "f9138026e58bdb767e6c6e974637ff9aacbaedf2695e30fef144e5d7d84448ff",
    ],
    "BSD-2-Clause": [
        "03469208ce47639b2a7cd9911342db5e50fd903d87f5e2cf2186abc10153b4c4",
        "177a3efdbd92ba7f1461b18696c255044636cec2c118128c4ccf08962cc5b3f1",
        "326e1c212e3d6ca64decd72383dd96a7f1b1a92af152332406bacff406b88990",
        "39be013f7a9844e4a7ba3c1875fc7c6e8364fe3b0bec31376a8df1aa8d8259b9",
        "5620b42a298ff0676933fe5b3db534cc539b6d5381f865bf81aecf5d9cedbf69",
        "603d586e4e617fb5ea3f5c07854c0a2f20a38a0f2da5bbf9af5861b6876fb7b1",
        "6629e9cd6157c6bf1ce8a493a6ce096242c97b3ec5a10d1f1774118e65984371",
        "69209035a797b0613126baebdaf509d82bc1c60ddfcdc4342a5e607598f0591f",
        "8027774096368556510a578ff4d19ab28b8072aa988cce24dfe85b7afbee8999",
        "830cb7718e859656b8f01b03d4e6c0e34f4424ea9f9194692e2b2661b09ce269",
        "8fdad3f5f76424553e14a0b41fd181c87ac73d9250a1e9f1a4cc76a7cb5adfff",
        "925e3306eb4a5616de812ebe7636c82195825e66ae2e33f8b7f4a9697c78b03b",
        "9d58679da238def67d796e9e6814065402d0f737e1e263ccdaf6c125e6126cff",
        "b0f4dc22a9bd544412e9211d56f8ed4041d74a9e481054226910b230e9bad188",
        "b7786e336b38d5844bf86a2ee573780396747b5f5a544c70e1e6a5733c9872e2",
        "cabdb1561988ce0b0ad8bf08a416e65c17848dddda8a68a1d0f7a6e1c6f41e90",
        "d03847c0c784e47f89622decd56e955b54bc8e975ffd4d8986652fbfc12f8a19",
        "d16a5839bdd63152aa7f0362d70687f556a8d60451057e67d4f4aa8fd9b36073",
        "d61a035ed74021f1fd3fb5fe3f4b8a7178ae91584e13e85e754316ec7a655026",
        "dbfd042c39f3488e66eccc56be5d90221b84e230c82a5b91d58474b44d599284",
        "e555c5e8dce80c72cc48ae0cd76bf4ab58109cad029f5e6288ba5027804274d5",
        "e835d4cab37d82b2782bf5a09cc12632e08714f367ecb670b91be8249b235ba6",
        "e9cc355b669d642ea9c3b065708c27a04393230e21e383e1bce9f84c45fd79d8",
        "ebe0e57739f88ad746c35a14450cf03ce09f19b161284c2877d7444dbc7d6eea",
    ],
    "BSD-3-Clause": [
        "0cadd0dc786319e8426ca00cb24808df44c708afdaa6dcb37f36213a57dfb75d",
        "1464d997de12fb9235a7b30da53ddc991b45e9f2341aa9ddc1d94d3d87b67cdf",
        "18b8c3806553726bfe7a3ec868ea4d82d82dbaed215618da6e21ce04a3e9c1d6",
        "1bf9f8cac756bcf7770b9420349378cf6aedfad66e21f9c51b82559392ca21cb",
        "2b91690c6f2e21e9d8b4d88ea30212a1e77fee53dac13e30cc5f9e97ca0bc1a0",
        "2fadbbb4e577ac3895394a76eec1c0ef0898993166449e4d06da95a8d3e5300e",
        "348b81f350ee32aa74274297188ef5ddd2e66d8c43b1317e102c66f11fa51645",
        "3c0b3d4dbb4f90881b4251fb0496f934e94ce1e2dc6ecd053e13356b6c28ecd5",
        "462941ce21c7e1107248a1052e179ba662e62ddda59e5070e936fbef83b056d9",
        "496512a6979b3cc25611aca49e2eaf17b167bcab0f13b6371f76e4d43bf8dbce",
        "49e4d161ae424705996a96475c9298080901d47b63eeb77ff0bca405dbad3c67",
        "4d957a9571b90d5dd295e39eedd1daa55c3aa83b637df66cbeb501cc39a909f1",
        "4e2990b71f18badb72e0309b68ab53dc3ee7b0fb631a1a58d11205ab1de6f46a",
        "537d2021b8e1e0e1d996913ff5a9eb4d532a77a1f7fd1063628862e09a3eec0c",
        "655d2ee52f5931cc9274a1042150ea2a1b5b294950931b4ae9c2e5f515b3dcb8",
        "6e01ad33a39bc7a56037100f35f4aa5dafcb8d9a7b3fd85a59551baa2659ce3b",
        "72d23ea8e41347dacbc89e095daec552716dbfc86c59e01f740e69482ef86a56",
        "7b3e349cfe416ba7f2926ea6f9af4da0ae72b5380a866dbd8533ed07e8acb1e8",
        "80e928d346053a16374bd8965df8b724bde7813286c7acf4e9c041e405fcddc8",
        "84616683ffb42e62421aff83966f21bf419e530de4bf6195d39cacc2dabaf192",
        "87a27971a68c32151dda12ef5ab55362701b3511f388c5d5b87a3c55a78748fd",
        "97b77a3a27c1d04334a25173f50b9d891742641a7de63e879d87ba483aa028e6",
        "a78d5effa371008bbcd35adcfc5aa0238edbaa6f1d6d82bed83df9b392d9a193",
        "ab899150d08a3ccf837f742a20fbd8dd108031100312f3224aa5e2d14e0d60f1",
        "b11ab6f573359041c69d5603572a4202a5a7897e8bef3e4c90c3d5dae3566f08",
        "b3ed01eaf1e9da374e8d39ea584bebe24f15715fae02a51842622df7022a5a11",
        "bc1f5e7175be943deddc1f81b63375cc138e452cbbcdbf1de2dfd94daedc3ce6",
        "bc824bfba95ae36cae34909b66b6b3d244cc4b719673e1b67fcf214c6a32408f",
        "befb3b14a52e89819b52f3b3a57068bb2b8607fe32e649220305ee5f5fb587db",
        "c22af43035f52c5cbe3e5ecd8791188d34ee0e4c7326a9422c3874a1b364bedc",
        "c4eac05500f152e45791066d5d199fff1b00fb9d2a10a18f4d4496d620cb9fb5",
        "c94a703b6cc0b5f8b2ad535c31650588aa9c6098110692bea38bf0c7f13118a3",
        "d0635fa8e5d595ed83a899f4c02e2afc8e951df0cdaf91b8b879498d88b76966",
        "dafaaa3bca0d465546d8c807c277331be1dcb0ba8303aac7adaa292e22253d74",
        "dd928bf8e63560ef7303fa15d2f79412a4314b6c9d1fb1e40105a56d7412af38",
        "e1f46968138db032bada90ba112a88cc3e118e53476a18d93475e248ca3a3ee1",
        "e5b24dc29c7cef64e7f1cd57475c4de0a0432972de078f80c42d6c3d3f41b702",
        "eb97a85516bb025e891223f051f696fea2c86bcd00a9d110c411f6204add053e",
        "ef6fe619e8097333509a9c0038285c4ad97f27ee88457a76ea63d76365575fa2",
        "f32f8665a52a3609a6d961831ef3084240ad994e60847ed38244fbc0f8972009",
    ],
    "GPL-2.0": [
        "0c64ee746791150d3c6210d29a2984d92afca30fa433f834ca884a3002b96384",
        "a15720aeb2b788e88d432511c07eda4b1fd0e27eb52cec918ce3462a543c5345",
        "ae2be2aaa68f5e52ef402874fc8c7c691879b445cb12e49d84f88168cc2d7dd6",
        "b0eea33c0c3558b8cc58145df00197f77dc3c1649fe13ddfad41d91a51040ef0",
        "f88b31b0e1c82a433fc3e8785ae4ec886c7901033caa3185acc088c13ced8ca9",
    ],
    "GPL-3.0": [
        "1ca9df986450559c97d78000cfdb4a26875c00b71f04cb55f4abc47ec12d60e2",
        "ee0d2b91860148fdc6916d4fbea5723c7b0c7330d7a45ee71fabe123ce7175f8",
    ],
    "ISC": [
        "0545a99a87b92c43eef3b1bce296f449a17a5ae60d83108ffe506386716238e2",
        "0afd3b319501518319787836e8bac829e7aa752d1ac129c3e5e94f53007ab195",
        "0e7beb4f6630453cf06bde3bf81eed4d528aa81a27c78717acf94c8de6659331",
        "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a",
        "23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1",
        "3a18a543aeafed5233ad5ccb08b93f7a57c343ed574047bde30761ad691bc636",
        "3f398d19fa04835e5e6ea6a32e56b7ff43f73c5447f15882c2e47a22560ff733",
        "40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db",
        "54b0254a56ce89f8fdc9c5436aeb18d2181b8b13dd13eb8a8d71a5919fdc7754",
        "5fb628af212d6618ceee2210c60a5dee79b64f7c54d6cb2c7b40f19369024708",
        "69fa52c152296f7b9c7d20421e8752565bd496f38557ccde49c1d496ad175784",
        "71e638daa9a9b5572892642ad3b2898d7860124998d2bff139e1f88d7dd38679",
        "7613028997fa74a617c4d871c7fe1d0d7807f37df498ea2ca83b10b509fa175f",
        "80c91bc2efd3e78116e00fde9052e737ea04907e8766e36081f7f7c856edfa95",
        "86cadf6b8ff9a33f9f1268672376624474ebcae80a1a08747115581a22146101",
        "979376ec2835226baa6a23dad6b4234f3d7a376ce1d6b39840a7f8e8ed3cbccb",
        "b5b951531a352474edea39b1b60c7f6e0def017f2ced90ec4e2d776a7a0fe7d7",
        "c645af0c7a3dc4a4bca8b8056e6cfe3d82e690951ca86a5e118e3ee404c8bf15",
        "d2edfe22fee0b50ca8215818a782ceb1396270d2fd40e1a2054bc866f5ddf374",
        "d4c3cf1b667a940cbc97659a847e058de9cea1e3256418978c804dd7a7d45c9e",
        "e6c96435b5fbfb15dab0d6a0efc6a1c5858afdce399e83ada3e53afcf1b563e6",
        "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee",
        "f8153c564ea104d0a6c7422e3531e2a0e43d7687c285e45f2abf2a233d491a22",
        "fd4e450e334b5e7722a9cb4a5ef92dda5eeb172eeee17b631a720d12591461b1",
    ],
    "LGPL-2.1": [
        "b46c8c8aaf296f36bb8838e45376bec939b76249b50bac6ab171dfbb8e896cdd",
        "ed875dac9045cba09a17867210991f3a4a82f80b82096b054560a3a8dae9d692",
    ],
    "LGPL-3.0": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-2.0": [
        "95f6a0d094cf3da6a140310541c7b576789031b600469b70877b34f97918e4c9",
    ],
    "Unlicense": [
        "7a4d92cdb11d254973a073803be1148a5402f1b2ca67808cdb3ef78b596102cd",
    ],
}
